SELECT region_id, month_label, zhvi, update_id
FROM (FROM valid_updates UNION ALL BY NAME FROM base_prices)
QUALIFY zhvi IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY region_id, month_label ORDER BY published_at DESC NULLS LAST, update_id DESC
)
