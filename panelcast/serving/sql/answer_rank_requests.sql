WITH asked AS (
    SELECT DISTINCT
        request_id, snapshot_year, coalesce(horizon, 5) AS horizon, coalesce(top_n, 50) AS top_n
    FROM forecast_requests
    WHERE endpoint = 'rank'
), judged AS (
    SELECT
        asked.*,
        CASE
            WHEN snapshot_year IS NULL OR top_n < 0 THEN 'bad_request'
            WHEN horizon NOT IN (5, 10) THEN 'bad_horizon'
            WHEN rank_no IS NULL THEN 'not_found'
            ELSE 'ok'
        END AS status
    FROM asked
    LEFT JOIN (SELECT * FROM ranked_forecasts WHERE rank_no = 1) USING (horizon, snapshot_year)
)
SELECT request_id, rank_no, status, city_norm, predicted_cagr
FROM judged
JOIN ranked_forecasts USING (horizon, snapshot_year)
WHERE status = 'ok' AND rank_no <= top_n
UNION ALL
SELECT request_id, 0, status, NULL, NULL FROM judged WHERE status <> 'ok'
