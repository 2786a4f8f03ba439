WITH per_tree AS (
    SELECT
        horizon, city_norm, snapshot_year, y_cagr, tree_no,
        sum(if(
            price_from <= price_level AND price_level < price_to
                AND momentum_from <= price_momentum_3y AND price_momentum_3y < momentum_to,
            leaf_value, 0
        )) AS share
    FROM temporal_split
    JOIN leaf_boxes ON leaf_horizon = horizon
    WHERE side = 'test'
    GROUP BY ALL
), so_far AS (
    SELECT
        horizon, tree_no,
        sum(share) OVER (PARTITION BY horizon, city_norm, snapshot_year ORDER BY tree_no) - y_cagr
            AS miss
    FROM per_tree
)
SELECT horizon, tree_no, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae
FROM so_far
GROUP BY ALL
