-- Every scored snapshot with its place in the list of its horizon and year.
SELECT
    horizon, snapshot_year,
    (row_number() OVER (
        PARTITION BY horizon, snapshot_year ORDER BY predicted_cagr DESC, city_norm
    ))::INTEGER AS rank_no,
    city_norm, predicted_cagr, price_level, price_momentum_3y
FROM score_snapshots
