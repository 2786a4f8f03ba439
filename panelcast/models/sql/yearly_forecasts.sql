-- The saved model's prediction for every priced city year and both horizons.
SELECT features.*, coalesce(sum(leaf_value), 0) AS predicted_cagr
FROM (SELECT unnest([5, 10]) AS horizon, * FROM yearly_features) features
LEFT JOIN leaf_boxes
    ON leaf_horizon = horizon
    AND price_from <= price_level AND price_level < price_to
    AND momentum_from <= coalesce(price_momentum_3y, 0)
    AND coalesce(price_momentum_3y, 0) < momentum_to
GROUP BY ALL
