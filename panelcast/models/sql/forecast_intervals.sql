WITH wide_enough AS (
    SELECT horizon, abs(miss) AS width
    FROM scored_split
    WHERE side = 'train'
    QUALIFY 10 * count(*) OVER (PARTITION BY horizon ORDER BY abs(miss))
        >= 9 * count(*) OVER (PARTITION BY horizon)
)
SELECT
    horizon, city_norm, snapshot_year, predicted_cagr, y_cagr, half_width,
    abs(miss) <= half_width AS covered
FROM scored_split
LEFT JOIN (SELECT horizon, min(width) AS half_width FROM wide_enough GROUP BY ALL) USING (horizon)
WHERE side = 'test'
