SELECT request_id, received_at, city_norm, snapshot_year, horizon, status, predicted_cagr
FROM predict_city_growth
JOIN (SELECT DISTINCT request_id, received_at FROM forecast_requests) USING (request_id)
