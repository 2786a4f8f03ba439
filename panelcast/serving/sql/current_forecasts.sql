SELECT
    horizon, city_norm, snapshot_year, price_level, price_momentum_3y, predicted_cagr,
    CASE WHEN price_level > 0 THEN price_level * pow(1 + predicted_cagr, horizon) END
        AS projected_price
FROM yearly_forecasts
QUALIFY snapshot_year = max(snapshot_year) OVER (PARTITION BY city_norm)
