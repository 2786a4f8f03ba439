WITH located AS (
    SELECT split.*, metro
    FROM temporal_split split
    JOIN yearly_features USING (city_norm, snapshot_year)
), lines AS (
    SELECT
        horizon, metro, count(*) AS train_rows,
        regr_slope(y_cagr, price_momentum_3y) AS slope,
        regr_intercept(y_cagr, price_momentum_3y) AS intercept
    FROM located
    WHERE side = 'train'
    GROUP BY ALL
    HAVING count(DISTINCT price_momentum_3y) > 1
)
SELECT
    horizon, metro, train_rows, count(y_cagr) AS test_rows, slope, intercept,
    sqrt(avg((intercept + slope * price_momentum_3y - y_cagr) ** 2)) AS test_rmse
FROM lines
LEFT JOIN (SELECT * FROM located WHERE side = 'test') USING (horizon, metro)
GROUP BY ALL
