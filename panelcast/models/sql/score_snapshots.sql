SELECT matrix.*, predicted_cagr
FROM build_snapshot_matrices matrix
JOIN yearly_forecasts USING (horizon, city_norm, snapshot_year)
