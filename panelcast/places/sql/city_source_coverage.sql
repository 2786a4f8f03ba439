WITH years AS (
    SELECT
        city_norm, count(price_level) AS price_years, count(result_count) AS school_years,
        count(price_level + result_count) AS shared_years
    FROM year_end_prices
    FULL JOIN weighted_school_scores USING (city_norm, year)
    GROUP BY ALL
)
SELECT
    coalesce(city_norm, city_key) AS city_norm, coalesce(price_years, 0) AS price_years,
    coalesce(school_years, 0) AS school_years, coalesce(shared_years, 0) AS shared_years,
    city_key IS NOT NULL AS has_coords
FROM years
FULL JOIN city_coords ON city_key = city_norm
WHERE coalesce(city_norm, city_key) <> ''
