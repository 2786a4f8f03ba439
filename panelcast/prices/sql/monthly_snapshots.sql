WITH monthly AS (
    SELECT city_norm, month_label, year, arg_max(zhvi, row_no) AS price
    FROM build_price_panel
    WHERE zhvi IS NOT NULL AND city_norm <> ''
    GROUP BY ALL
), framed AS (
    SELECT
        *,
        max(price) OVER (same_month RANGE BETWEEN 3 PRECEDING AND 3 PRECEDING) AS past,
        max(price) OVER (same_month RANGE BETWEEN 5 FOLLOWING AND 5 FOLLOWING) AS in_5,
        max(price) OVER (same_month RANGE BETWEEN 10 FOLLOWING AND 10 FOLLOWING) AS in_10
    FROM monthly
    WINDOW same_month AS (PARTITION BY city_norm, month_label[6:7] ORDER BY year)
)
SELECT
    city_norm, month_label, price AS price_level,
    CASE WHEN price > 0 AND past > 0 THEN pow(price / past, 1 / 3) - 1 END AS price_momentum_3y,
    CASE WHEN price > 0 AND in_5 > 0 THEN pow(in_5 / price, 1 / 5) - 1 END AS y_cagr_5y,
    CASE WHEN price > 0 AND in_10 > 0 THEN pow(in_10 / price, 1 / 10) - 1 END AS y_cagr_10y
FROM framed
