WITH yearly AS (
    SELECT region_id, year, arg_max(zhvi, month_label) AS price FROM base_prices GROUP BY ALL
)
SELECT
    later.year - now.year AS horizon, now.region_id, now.year AS snapshot_year,
    now.price AS price_level,
    CASE WHEN past.price > 0 AND now.price > 0
        THEN pow(now.price / past.price, 1 / 3) - 1
    END AS price_momentum_3y,
    CASE WHEN now.price > 0 AND later.price > 0
        THEN pow(later.price / now.price, 1 / horizon) - 1
    END AS y_cagr
FROM yearly now
JOIN yearly later ON later.region_id = now.region_id AND later.year - now.year IN (5, 10)
LEFT JOIN yearly past ON past.region_id = now.region_id AND past.year = now.year - 3
