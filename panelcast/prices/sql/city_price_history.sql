SELECT city_norm, list(year ORDER BY year) AS years, list(price_level ORDER BY year) AS prices
FROM year_end_prices
GROUP BY ALL
