-- The first column of each name in each price file, and whether it counts as a month.
WITH named AS (
    SELECT file_path, text AS name, min(column_no) AS column_no
    FROM line_fields
    WHERE feed = 'price' AND is_header
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN bool_or(regexp_full_match(name, '\d{4}-\d{2}')) OVER (PARTITION BY file_path)
        THEN regexp_full_match(name, '\d{4}-\d{2}')
        ELSE regexp_matches(name, '^\d{4}-\d{2}')
    END AS is_month
FROM named
