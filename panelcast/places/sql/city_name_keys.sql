WITH spellings AS (
    -- DuckDB's upper() keeps the sharp s a single letter, so it is spelt out first.
    SELECT raw_name, upper(replace(raw_name, 'ß', 'ss')) AS capitals, count(*) AS row_count
    FROM (
        SELECT region_name AS raw_name FROM home_values
        UNION ALL
        SELECT city FROM school_results
        UNION ALL
        SELECT city FROM forecast_requests
    )
    WHERE raw_name IS NOT NULL
    GROUP BY raw_name
)
SELECT
    raw_name,
    trim(regexp_replace(regexp_replace(capitals, '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g'))
        AS city_norm,
    trim(regexp_replace(regexp_replace(capitals, '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g'))
        AS search_key,
    row_count
FROM spellings
