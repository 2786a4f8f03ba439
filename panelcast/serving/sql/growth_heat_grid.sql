SELECT
    horizon, snapshot_year,
    floor(4 * lat)::INTEGER AS cell_row, floor(4 * lon)::INTEGER AS cell_col,
    count(*) AS cities, avg(predicted_cagr) AS mean_cagr, max(predicted_cagr) AS max_cagr,
    first(city_norm ORDER BY predicted_cagr DESC, city_norm) AS best_city
FROM score_snapshots
JOIN city_coords ON city_key = city_norm
GROUP BY ALL
