SELECT
    horizon, count(*) AS test_rows, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae,
    avg(miss) AS bias, sqrt(avg((price_momentum_3y - y_cagr) ** 2)) AS momentum_rmse
FROM scored_split
WHERE side = 'test'
GROUP BY ALL
