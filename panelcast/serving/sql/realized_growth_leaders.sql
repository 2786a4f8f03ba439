SELECT
    horizon, snapshot_year,
    (row_number() OVER (
        PARTITION BY horizon, snapshot_year ORDER BY y_cagr DESC, city_norm
    ))::INTEGER AS rank_no,
    city_norm, price_level, price_momentum_3y, y_cagr
FROM build_snapshot_matrices
WHERE y_cagr IS NOT NULL
QUALIFY rank_no <= 50
