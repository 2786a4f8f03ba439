-- The loaded school results that can enter an index, typed.
SELECT
    result_id, org_level, coalesce(city_norm, '') AS city_norm, school_year AS year,
    try_cast(enrollment AS DOUBLE) AS pupils,
    try_cast(pct_meets AS DOUBLE) AS meets_rate,
    try_cast(pct_masters AS DOUBLE) AS masters_rate
FROM school_results
LEFT JOIN city_name_keys ON raw_name = city
WHERE school_year IS NOT NULL AND pupils > 0
    AND isfinite(pupils) AND isfinite(meets_rate) AND isfinite(masters_rate)
    AND regexp_full_match(
        COLUMNS(['enrollment', 'pct_meets', 'pct_masters']),
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
    )
