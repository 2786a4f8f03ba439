SELECT
    file_path, line_no, name AS month_label, try_cast(name[:4] AS INTEGER) AS year,
    max(cell) FILTER (name = 'RegionName') OVER (PARTITION BY file_path, line_no) AS region_name,
    number AS zhvi,
    CASE WHEN cell IS NULL THEN 'missing' WHEN number IS NULL THEN 'junk' ELSE 'number' END
        AS cell_kind
FROM price_file_cells
QUALIFY is_month
