WITH records AS (
    SELECT
        file_path, line_no,
        max(cell) FILTER (name = 'RegionID') AS region_id,
        max(cell) FILTER (name = 'RegionName') AS region_name,
        region_name || coalesce(', ' || upper(max(cell) FILTER (name = state_column)), '') AS place,
        region_name || ', ' || upper(max(cell) FILTER (name = 'StateName')) AS spelt_out
    FROM price_file_cells
    GROUP BY file_path, line_no
), known AS (
    SELECT place, min(region_id) AS known_id
    FROM (SELECT region_id, unnest([place, spelt_out]) AS place FROM records)
    GROUP BY place
    HAVING count(DISTINCT region_id) = 1
), listed AS (
    SELECT *, coalesce(region_id, known_id, place) AS region, name[:7] AS month_label
    FROM price_file_cells
    JOIN records USING (file_path, line_no)
    LEFT JOIN known USING (place)
)
SELECT
    region, month_label, number AS zhvi, file_path,
    count(*) OVER one_price AS times_listed,
    min(number) OVER one_price AS lowest,
    max(number) OVER one_price AS highest
FROM listed
WHERE is_month AND number IS NOT NULL AND region IS NOT NULL
WINDOW one_price AS (PARTITION BY region, month_label)
QUALIFY 1 = row_number()
    OVER (one_price ORDER BY last_month DESC, file_path DESC, line_no DESC, column_no DESC)
