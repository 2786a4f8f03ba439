WITH sizes AS (
    SELECT file_path, count(DISTINCT line_no) FILTER (NOT is_header) AS data_lines
    FROM line_fields
    WHERE feed = 'school'
    GROUP BY ALL
), headers AS (
    SELECT
        *,
        standard_name IN ('city', 'enrollment', 'pct_meets', 'pct_masters') AS is_required,
        is_required OR standard_name = 'year' AS is_used,
        regexp_replace(file_path, '^.*/|\.[^./]*$', '', 'g') AS stem
    FROM school_header_map
)
SELECT
    file_path,
    try_cast(regexp_extract(stem, '20\d\d') AS INTEGER) AS name_year,
    CASE WHEN bool_or(standard_name = 'year') THEN 'column' WHEN name_year > 0 THEN 'name' END
        AS year_source,
    data_lines,
    CASE
        WHEN file_path LIKE '%/%' OR file_path NOT LIKE '%.csv' THEN 'ignored'
        WHEN year_source IS NULL THEN 'no_year'
        WHEN count(DISTINCT standard_name) FILTER (is_required) < 4 THEN 'missing_column'
        WHEN count(DISTINCT standard_name) FILTER (is_used) < count(*) FILTER (is_used)
            THEN 'ambiguous_column'
        ELSE 'ok'
    END AS status
FROM headers
JOIN sizes USING (file_path)
GROUP BY file_path, stem, data_lines
