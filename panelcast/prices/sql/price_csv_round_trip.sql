WITH totals AS (
    SELECT
        row_no, region_id, region_name, state_code, state_name, metro, county_name,
        count(zhvi)::INTEGER AS months_present, coalesce(sum(zhvi), 0) AS price_sum
    FROM source_cells
    GROUP BY ALL
)
SELECT * REPLACE (
    CASE WHEN region_name NOT IN (FROM missing_tokens) THEN region_name END AS region_name,
    CASE WHEN state_code NOT IN (FROM missing_tokens) THEN state_code END AS state_code,
    CASE WHEN state_name NOT IN (FROM missing_tokens) THEN state_name END AS state_name,
    CASE WHEN metro NOT IN (FROM missing_tokens) THEN metro END AS metro,
    CASE WHEN county_name NOT IN (FROM missing_tokens) THEN county_name END AS county_name
)
FROM totals
