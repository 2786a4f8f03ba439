WITH headers AS (
    SELECT
        *,
        regexp_replace(lower(text), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS plain
    FROM line_fields
    WHERE feed = 'school' AND is_header
)
SELECT
    file_path, column_no, text AS raw_name,
    CASE
        WHEN plain = 'city' THEN 'city'
        WHEN plain IN ('enrollment', 'total_enrollment', 'total students') THEN 'enrollment'
        WHEN regexp_matches(plain, '^%? ?(students )?meets|meets grade level') THEN 'pct_meets'
        WHEN regexp_matches(plain, '^%? ?(students )?masters|masters grade level')
            THEN 'pct_masters'
        ELSE text
    END AS standard_name
FROM headers
