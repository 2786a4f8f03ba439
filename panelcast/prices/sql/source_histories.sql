-- What the eligibility rules look at in each source row.
SELECT
    row_no, region_id, region_name, state_code, metro,
    coalesce(regexp_matches(metro, '[^\t-\r\x{85}\p{Z}]'), false) AS has_metro,
    count(zhvi)::INTEGER AS months_present
FROM source_cells
GROUP BY ALL
