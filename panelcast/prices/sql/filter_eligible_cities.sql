SELECT
    row_no, region_id, region_name, metro, months_present,
    count(DISTINCT region_name) OVER (PARTITION BY metro) AS metro_cities
FROM source_histories
WHERE state_code = 'TX' AND has_metro AND months_present >= 60
QUALIFY metro_cities >= 3
