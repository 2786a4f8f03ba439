SELECT 'raw' AS stage, count(*) AS row_count, count(DISTINCT nullif(city_norm, '')) AS city_count
FROM home_values
LEFT JOIN city_name_keys ON raw_name = region_name
UNION ALL
SELECT 'eligible', count(*), count(DISTINCT nullif(city_norm, ''))
FROM filter_eligible_cities
LEFT JOIN city_name_keys ON raw_name = region_name
UNION ALL
SELECT 'panel', count(*), count(DISTINCT nullif(city_norm, '')) FROM build_price_panel
UNION ALL
SELECT 'matrix_5y', count(*), count(DISTINCT city_norm)
FROM build_snapshot_matrices
WHERE horizon = 5
UNION ALL
SELECT 'matrix_10y', count(*), count(DISTINCT city_norm)
FROM build_snapshot_matrices
WHERE horizon = 10
UNION ALL
SELECT 'education', count(*), count(DISTINCT nullif(city_norm, '')) FROM build_education_index
