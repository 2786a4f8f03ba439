SELECT
    horizon, city_norm, snapshot_year, snapshot_year + horizon AS label_year,
    CASE WHEN side = 'train'
        AND label_year > min(snapshot_year) FILTER (side = 'test') OVER (PARTITION BY horizon)
        THEN 'gap' ELSE side
    END AS side
FROM temporal_split
