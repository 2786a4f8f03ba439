SELECT
    horizon, snapshot_year, rank_no, city_norm,
    printf('%.2f%%', round(predicted_cagr * 10000) / 100) AS growth_text,
    if(price_level < 0, '-', '') || format('{:,}', round(abs(price_level))::BIGINT) AS price_text,
    coalesce(printf('%.2f%%', round(price_momentum_3y * 10000) / 100), 'N/A') AS momentum_text
FROM rank_cities
