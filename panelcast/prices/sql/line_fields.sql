-- Every field of every raw price and school line, unquoted. cell is null if the field is missing.
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY feed, file_path) AS is_header
    FROM (
        SELECT 'price' AS feed, * FROM price_lines
        UNION ALL
        SELECT 'school' AS feed, * FROM school_lines
    )
), split AS (
    SELECT
        *,
        regexp_extract_all(
            if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1
        ) AS fields
    FROM lines
    WHERE is_header OR line_text <> ''
)
SELECT
    feed, file_path, line_no, is_header, column_no::INTEGER AS column_no,
    if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text,
    CASE WHEN text NOT IN (FROM missing_tokens) THEN text END AS cell,
    CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
    END AS number
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS column_no FROM split)
