WITH source_keys AS (
    SELECT DISTINCT city_norm AS source_key
    FROM home_values
    JOIN city_name_keys ON raw_name = region_name
    WHERE city_norm <> ''
), missed AS (
    SELECT
        asked.city_norm,
        CASE
            WHEN asked.city_norm NOT IN (FROM source_keys) THEN 'unknown_city'
            WHEN asked.city_norm NOT IN (SELECT city_norm FROM year_end_prices) THEN 'not_eligible'
            WHEN year IS NULL THEN 'no_price'
            ELSE 'outcome_unknown'
        END AS reason,
        count(*) AS requests
    FROM predict_city_growth asked
    LEFT JOIN year_end_prices priced ON priced.city_norm = asked.city_norm AND year = snapshot_year
    WHERE status = 'not_found'
    GROUP BY 1, 2
)
SELECT
    missed.*,
    first(source_key ORDER BY levenshtein(city_norm, source_key), source_key) AS likely_city
FROM missed
LEFT JOIN source_keys
    ON reason = 'unknown_city' AND city_norm <> '' AND levenshtein(city_norm, source_key) <= 2
GROUP BY ALL
