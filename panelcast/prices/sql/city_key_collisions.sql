SELECT
    city_norm, count(*) AS source_rows, count(DISTINCT region_id) AS regions,
    count(DISTINCT region_name) AS spellings, count(DISTINCT metro) AS metros,
    count(DISTINCT region_id) FILTER (row_no IN (SELECT row_no FROM year_end_prices))
        AS regions_used
FROM filter_eligible_cities
JOIN city_name_keys ON raw_name = region_name
WHERE city_norm <> ''
GROUP BY city_norm
HAVING regions > 1
