SELECT
    horizon, city_norm, snapshot_year,
    CASE WHEN dense_rank() OVER (PARTITION BY horizon ORDER BY snapshot_year)
        <= floor(count(DISTINCT snapshot_year) OVER (PARTITION BY horizon) * 0.7::DOUBLE)
        THEN 'train' ELSE 'test'
    END AS side,
    price_level, price_momentum_3y, y_cagr
FROM build_snapshot_matrices
WHERE price_momentum_3y IS NOT NULL AND y_cagr IS NOT NULL
