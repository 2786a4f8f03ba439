WITH RECURSIVE growing AS (
    SELECT city_norm, predicted_cagr
    FROM current_forecasts
    JOIN city_coords ON city_key = city_norm
    WHERE horizon = 5 AND predicted_cagr >= 0.04
), links AS MATERIALIZED (
    SELECT * FROM nearby_cities WHERE km <= 15 AND other_norm IN (SELECT city_norm FROM growing)
), reached AS (
    SELECT city_norm AS origin, city_norm FROM growing
    UNION
    SELECT origin, other_norm FROM reached JOIN links USING (city_norm) WHERE origin < other_norm
)
SELECT
    city_norm, predicted_cagr, hotspot,
    count(*) OVER (PARTITION BY hotspot) AS hotspot_cities,
    avg(predicted_cagr) OVER (PARTITION BY hotspot) AS hotspot_cagr
FROM growing
JOIN (SELECT city_norm, min(origin) AS hotspot FROM reached GROUP BY ALL) USING (city_norm)
