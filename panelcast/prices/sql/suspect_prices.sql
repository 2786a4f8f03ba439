SELECT
    row_no, month_label, zhvi,
    lag(CASE WHEN zhvi > 0 THEN zhvi END IGNORE NULLS)
        OVER (PARTITION BY row_no ORDER BY month_label) AS previous_price,
    CASE
        WHEN zhvi <= 0 THEN 'non_positive'
        WHEN zhvi > 2 * previous_price OR zhvi < previous_price / 2 THEN 'jump'
    END AS reason,
    month_label = max(month_label) OVER (PARTITION BY row_no, year) AS year_end
FROM source_cells
WHERE zhvi IS NOT NULL
QUALIFY reason IS NOT NULL
