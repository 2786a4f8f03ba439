-- The saved model's leaves with infinities for their open bounds.
SELECT
    horizon AS leaf_horizon, tree_no, leaf_value,
    coalesce(price_from, '-inf') AS price_from, coalesce(price_to, 'inf') AS price_to,
    coalesce(momentum_from, '-inf') AS momentum_from, coalesce(momentum_to, 'inf') AS momentum_to
FROM model_leaves
