SELECT
    now.metro, now.year, count(*) AS cities,
    avg(now.price_level) AS mean_price, median(now.price_level) AS median_price,
    median(now.price_level / past.price_level - 1) FILTER (now.price_level > 0) AS median_growth
FROM year_end_prices now
LEFT JOIN year_end_prices past
    ON past.city_norm = now.city_norm AND past.year = now.year - 1 AND past.price_level > 0
GROUP BY ALL
