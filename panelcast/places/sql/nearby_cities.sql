-- Pairs of different cities within 25 km, which is less than a quarter of a degree of latitude.
SELECT
    a.city_key AS city_norm, b.city_key AS other_norm,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))) AS km
FROM city_coords a
JOIN city_coords b ON b.lat BETWEEN a.lat - 0.25 AND a.lat + 0.25
WHERE a.city_key <> b.city_key AND km <= 25
