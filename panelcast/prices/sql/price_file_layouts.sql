WITH sizes AS (
    SELECT file_path, count(DISTINCT line_no) FILTER (NOT is_header) AS data_lines
    FROM line_fields
    WHERE feed = 'price'
    GROUP BY ALL
)
SELECT
    file_path,
    min(name) FILTER (name IN ('State', 'StateName')) AS state_column,
    bool_or(name = 'Metro') AS has_metro,
    (count(*) FILTER (is_month))::INTEGER AS month_count,
    min(name) FILTER (is_month) AS first_month,
    max(name) FILTER (is_month) AS last_month,
    data_lines,
    CASE
        WHEN state_column IS NULL THEN 'no_state'
        WHEN month_count = 0 THEN 'no_months'
        WHEN NOT bool_or(name = 'RegionName') THEN 'no_name'
        ELSE 'ok'
    END AS status
FROM price_file_columns
JOIN sizes USING (file_path)
GROUP BY file_path, data_lines
