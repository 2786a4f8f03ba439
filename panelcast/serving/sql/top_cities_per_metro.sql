SELECT
    horizon, snapshot_year, metro,
    (row_number() OVER (one_metro ORDER BY predicted_cagr DESC, city_norm))::INTEGER AS rank_no,
    city_norm, predicted_cagr,
    count(*) OVER one_metro AS metro_cities,
    avg(predicted_cagr) OVER one_metro AS metro_mean_cagr
FROM score_snapshots
JOIN yearly_features USING (city_norm, snapshot_year)
WINDOW one_metro AS (PARTITION BY horizon, snapshot_year, metro)
QUALIFY rank_no <= 3
