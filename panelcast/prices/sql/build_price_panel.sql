SELECT
    row_no, region_id, region_name, state_code, state_name, metro, county_name,
    month_label, zhvi, year, coalesce(city_norm, '') AS city_norm
FROM source_cells
LEFT JOIN city_name_keys ON raw_name = region_name
WHERE row_no IN (SELECT row_no FROM filter_eligible_cities)
