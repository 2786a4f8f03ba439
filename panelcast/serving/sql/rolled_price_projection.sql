WITH RECURSIVE latest AS (
    SELECT
        city_norm, year, price_level AS price,
        max(price_level) OVER (by_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS ago_1,
        max(price_level) OVER (by_year RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING) AS ago_2,
        max(price_level) OVER (by_year RANGE BETWEEN 3 PRECEDING AND 3 PRECEDING) AS ago_3
    FROM year_end_prices
    WINDOW by_year AS (PARTITION BY city_norm ORDER BY year)
    QUALIFY year = max(year) OVER (PARTITION BY city_norm) AND price_level > 0
), path AS (
    SELECT *, 0 AS step, 0::DOUBLE AS growth_rate FROM latest
    UNION ALL
    SELECT city_norm, year + 1, price * (1 + rate), price, ago_1, ago_2, step + 1, rate
    FROM (
        SELECT known.*, coalesce(sum(leaf_value), 0) AS rate
        FROM (
            SELECT *, if(price > 0 AND ago_3 > 0, pow(price / ago_3, 1 / 3) - 1, 0) AS momentum
            FROM path
            WHERE step < 10
        ) known
        LEFT JOIN (SELECT * FROM leaf_boxes WHERE leaf_horizon = 5)
            ON price_from <= price AND price < price_to
            AND momentum_from <= momentum AND momentum < momentum_to
        GROUP BY ALL
    )
)
SELECT city_norm, year, growth_rate, price AS projected_price FROM path WHERE step > 0
