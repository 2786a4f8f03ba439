-- Price level and momentum of every priced city year, whether or not its outcome is known.
SELECT
    now.city_norm, now.year AS snapshot_year, now.metro, now.price_level,
    CASE WHEN past.price_level > 0 AND now.price_level > 0
        THEN pow(now.price_level / past.price_level, 1 / 3) - 1
    END AS price_momentum_3y
FROM year_end_prices now
LEFT JOIN year_end_prices past ON past.city_norm = now.city_norm AND past.year = now.year - 3
