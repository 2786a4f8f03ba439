WITH yearly AS (
    SELECT region_id, month_label[:4]::INTEGER AS year, arg_max(zhvi, month_label) AS price
    FROM merge_price_updates
    GROUP BY ALL
), latest AS (
    SELECT
        now.region_id, now.year AS snapshot_year, now.price AS price_level,
        CASE WHEN past.price > 0 AND now.price > 0 THEN pow(now.price / past.price, 1 / 3) - 1 END
            AS price_momentum_3y
    FROM yearly now
    LEFT JOIN yearly past ON past.region_id = now.region_id AND past.year = now.year - 3
    QUALIFY now.year = max(now.year) OVER (PARTITION BY now.region_id)
)
SELECT latest.*, coalesce(sum(leaf_value), 0) AS predicted_cagr
FROM latest
LEFT JOIN (SELECT * FROM leaf_boxes WHERE leaf_horizon = 5)
    ON price_from <= price_level AND price_level < price_to
    AND momentum_from <= coalesce(price_momentum_3y, 0)
    AND coalesce(price_momentum_3y, 0) < momentum_to
GROUP BY ALL
