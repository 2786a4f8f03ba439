SELECT
    horizon, metro, count(*) AS test_rows, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae,
    avg(miss) AS bias,
    first(city_norm ORDER BY abs(miss) DESC, city_norm, snapshot_year) AS worst_city,
    first(snapshot_year ORDER BY abs(miss) DESC, city_norm, snapshot_year) AS worst_year
FROM scored_split
WHERE side = 'test'
GROUP BY ALL
