WITH records AS (
    SELECT
        file_path, line_no, state_column, has_metro,
        max(cell) FILTER (name = 'RegionName') AS region_name,
        max(cell) FILTER (name = 'Metro') AS metro,
        max(cell) FILTER (name = state_column) AS state,
        (count(cell) FILTER (is_month))::INTEGER AS months_present
    FROM price_file_cells
    GROUP BY ALL
)
SELECT file_path, line_no, region_name, metro, months_present
FROM records
WHERE if(state_column = 'State', state = 'TX', upper(state) = 'TEXAS')
    AND (NOT has_metro OR regexp_matches(metro, '[^\t-\r\x{85}\p{Z}]'))
    AND months_present >= 60
QUALIFY NOT has_metro OR count(DISTINCT region_name) OVER (PARTITION BY file_path, metro) >= 3
