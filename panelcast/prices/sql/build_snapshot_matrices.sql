SELECT
    later.year - snapshot_year AS horizon, city_norm, snapshot_year,
    now.price_level, price_momentum_3y,
    CASE WHEN now.price_level > 0 AND later.price_level > 0
        THEN pow(later.price_level / now.price_level, 1 / horizon) - 1
    END AS y_cagr
FROM yearly_features now
JOIN year_end_prices later USING (city_norm)
WHERE horizon IN (5, 10)
