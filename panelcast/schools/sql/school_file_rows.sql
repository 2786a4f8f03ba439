WITH records AS (
    SELECT
        file_path, line_no,
        coalesce(max(cell) FILTER (standard_name = 'city'), '') AS city,
        CASE WHEN year_source = 'column'
            THEN try_cast(trunc(max(number) FILTER (standard_name = 'year')) AS INTEGER)
            ELSE name_year
        END AS year,
        max(number) FILTER (standard_name = 'enrollment') AS enrollment,
        max(number) FILTER (standard_name = 'pct_meets') AS pct_meets,
        max(number) FILTER (standard_name = 'pct_masters') AS pct_masters
    FROM line_fields
    JOIN school_file_check USING (file_path)
    JOIN school_header_map USING (file_path, column_no)
    WHERE feed = 'school' AND NOT is_header AND status = 'ok'
    GROUP BY file_path, line_no, year_source, name_year
)
SELECT
    file_path, line_no,
    trim(regexp_replace(
        regexp_replace(upper(replace(city, 'ß', 'ss')), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g'
    )) AS city_norm,
    year, enrollment, pct_meets, pct_masters,
    CASE
        WHEN year IS NULL THEN 'no_year'
        WHEN coalesce(enrollment, 0) <= 0 THEN 'bad_enrollment'
        WHEN pct_meets IS NULL OR pct_masters IS NULL THEN 'bad_score'
        ELSE 'ok'
    END AS verdict
FROM records
