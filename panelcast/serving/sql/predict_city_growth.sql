WITH asked AS (
    SELECT DISTINCT
        request_id, city, coalesce(city_norm, '') AS city_norm, snapshot_year,
        coalesce(horizon, 5) AS horizon
    FROM forecast_requests
    LEFT JOIN city_name_keys ON raw_name = city
    WHERE endpoint = 'predict'
)
SELECT
    request_id, city_norm, snapshot_year, horizon,
    CASE
        WHEN city IS NULL OR snapshot_year IS NULL THEN 'bad_request'
        WHEN horizon NOT IN (5, 10) THEN 'bad_horizon'
        WHEN predicted_cagr IS NULL THEN 'not_found'
        ELSE 'ok'
    END AS status,
    predicted_cagr, price_level,
    CASE WHEN status = 'ok' THEN coalesce(price_momentum_3y, 0) END AS price_momentum_3y
FROM asked
LEFT JOIN score_snapshots USING (horizon, city_norm, snapshot_year)
