-- One row per record of a usable price file and column of its header, absent fields included.
WITH fields AS (
    SELECT * FROM line_fields WHERE feed = 'price' AND NOT is_header
)
SELECT
    file_path, line_no, state_column, has_metro, last_month,
    column_no, name, is_month, cell, number
FROM (SELECT DISTINCT file_path, line_no FROM fields)
JOIN price_file_layouts USING (file_path)
JOIN price_file_columns USING (file_path)
LEFT JOIN fields USING (file_path, line_no, column_no)
WHERE status = 'ok'
