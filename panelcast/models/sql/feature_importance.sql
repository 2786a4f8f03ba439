WITH means AS (
    SELECT horizon, avg(price_level) AS mean_price, avg(price_momentum_3y) AS mean_momentum
    FROM temporal_split
    WHERE side = 'train'
    GROUP BY ALL
), variants AS (
    SELECT
        *,
        if(feature = 'price_level', mean_price, price_level) AS price,
        if(feature = 'price_level', price_momentum_3y, mean_momentum) AS momentum
    FROM (SELECT *, unnest(['price_level', 'price_momentum_3y']) AS feature FROM scored_split)
    JOIN means USING (horizon)
    WHERE side = 'test'
), rescored AS (
    SELECT variants.*, coalesce(sum(leaf_value), 0) AS second_cagr
    FROM variants
    LEFT JOIN leaf_boxes
        ON leaf_horizon = horizon AND price_from <= price AND price < price_to
        AND momentum_from <= momentum AND momentum < momentum_to
    GROUP BY ALL
)
SELECT
    horizon, feature, sqrt(avg(miss ** 2)) AS rmse,
    sqrt(avg((second_cagr - y_cagr) ** 2)) AS rmse_without,
    avg(abs(second_cagr - predicted_cagr)) AS mean_shift
FROM rescored
GROUP BY ALL
