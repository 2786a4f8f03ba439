WITH versions AS (
    SELECT *
    FROM valid_updates
    WINDOW by_time AS (PARTITION BY region_id, month_label ORDER BY published_at, update_id)
    QUALIFY row_number() OVER by_time = 1 OR zhvi IS DISTINCT FROM lag(zhvi) OVER by_time
)
SELECT
    region_id, month_label, (row_number() OVER by_time)::INTEGER AS version_no, update_id, zhvi,
    published_at AS valid_from, lead(published_at) OVER by_time AS valid_to
FROM versions
WINDOW by_time AS (PARTITION BY region_id, month_label ORDER BY published_at, update_id)
