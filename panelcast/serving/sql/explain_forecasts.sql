WITH shares AS (
    SELECT
        leaves.*,
        avg((price_from <= price_level AND price_level < price_to)::INTEGER) AS price_share,
        avg((momentum_from <= price_momentum_3y AND price_momentum_3y < momentum_to)::INTEGER)
            AS momentum_share
    FROM (SELECT *, row_number() OVER () AS leaf_no FROM leaf_boxes) leaves
    JOIN temporal_split ON horizon = leaf_horizon AND side = 'train'
    GROUP BY ALL
), bases AS (
    SELECT horizon, avg(predicted_cagr) AS base_cagr
    FROM scored_split
    WHERE side = 'train'
    GROUP BY horizon
), means AS (
    SELECT
        horizon, city_norm, snapshot_year, predicted_cagr, base_cagr,
        sum(if(price_from <= price AND price < price_to, leaf_value * momentum_share, 0))
            AS own_price,
        sum(if(momentum_from <= momentum AND momentum < momentum_to, leaf_value * price_share, 0))
            AS own_momentum
    FROM (
        SELECT *, price_level AS price, coalesce(price_momentum_3y, 0) AS momentum
        FROM current_forecasts
    )
    JOIN bases USING (horizon)
    LEFT JOIN shares ON leaf_horizon = horizon
    GROUP BY ALL
)
SELECT
    horizon, city_norm, snapshot_year, predicted_cagr, base_cagr,
    (own_price - base_cagr + predicted_cagr - own_momentum) / 2 AS price_effect,
    (own_momentum - base_cagr + predicted_cagr - own_price) / 2 AS momentum_effect
FROM means
