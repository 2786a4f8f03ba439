WITH mapped AS (
    SELECT city_norm, snapshot_year, price_momentum_3y
    FROM build_snapshot_matrices
    JOIN city_coords ON city_key = city_norm
    WHERE horizon = 5
)
SELECT
    own.*,
    count(other.price_momentum_3y) AS neighbors, avg(other.price_momentum_3y) AS neighbor_mean
FROM mapped own
LEFT JOIN nearby_cities USING (city_norm)
LEFT JOIN mapped other ON other.city_norm = other_norm AND other.snapshot_year = own.snapshot_year
GROUP BY ALL
