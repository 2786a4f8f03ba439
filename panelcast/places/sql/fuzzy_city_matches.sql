WITH price_keys AS (
    SELECT DISTINCT city_norm AS price_key
    FROM home_values
    JOIN city_name_keys ON raw_name = region_name
    WHERE city_norm <> ''
), unmatched AS (
    SELECT DISTINCT city_norm
    FROM school_results
    JOIN city_name_keys ON raw_name = city
    WHERE city_norm <> '' AND city_norm NOT IN (FROM price_keys)
), closest AS (
    SELECT city_norm, price_key, levenshtein(city_norm, price_key)::INTEGER AS edits
    FROM unmatched
    JOIN price_keys ON abs(len(city_norm) - len(price_key)) <= 2
    WHERE edits <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY city_norm)
)
SELECT
    city_norm, min(price_key) AS match_norm, min(edits) AS distance, count(edits) AS candidates
FROM unmatched
LEFT JOIN closest USING (city_norm)
GROUP BY ALL
