-- The split rows with their metro, prediction and error.
SELECT split.*, metro, predicted_cagr, predicted_cagr - y_cagr AS miss
FROM temporal_split split
JOIN yearly_forecasts USING (horizon, city_norm, snapshot_year)
