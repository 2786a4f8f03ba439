WITH priced AS (
    SELECT *
    FROM valid_updates
    QUALIFY zhvi IS NOT NULL AND 1 = row_number()
        OVER (PARTITION BY region_id, month_label ORDER BY published_at DESC, update_id DESC)
)
SELECT
    region_id, month_label[:4]::INTEGER AS year, max(month_label) AS month_label,
    arg_max(zhvi, month_label) AS price_level, count(*)::INTEGER AS months_present
FROM priced
GROUP BY ALL
