SELECT
    horizon, snapshot_year, count(*) AS points,
    min(lat) - 0.2 * (max(lat) - min(lat)) AS south,
    max(lat) + 0.2 * (max(lat) - min(lat)) AS north,
    min(lon) - 0.2 * (max(lon) - min(lon)) AS west,
    max(lon) + 0.2 * (max(lon) - min(lon)) AS east
FROM growth_map_layer
GROUP BY ALL
