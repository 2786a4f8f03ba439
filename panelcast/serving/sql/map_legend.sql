WITH entries AS (
    SELECT DISTINCT horizon, snapshot_year, unnest([0, 1, 2, 3, 4, 5, 6]) AS band
    FROM growth_map_layer
)
SELECT
    horizon, snapshot_year, band,
    ['below -5%', '-5% to 0%', '0% to 2%', '2% to 4%', '4% to 6%', '6% to 8%', '8% or more']
        [band + 1] AS label,
    ['#4b6cb7', '#88a8d8', '#c7c7c7', '#fee08b', '#fdae61', '#f46d43', '#d73027'][band + 1]
        AS color,
    count(rank_no) AS markers
FROM entries
LEFT JOIN growth_map_layer USING (horizon, snapshot_year, band)
GROUP BY horizon, snapshot_year, band
