WITH bodies AS (
    SELECT DISTINCT batch_id, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM batch_requests
), judged AS (
    SELECT
        batch_id, json_extract(body, '$.cities[*]') AS items,
        try_cast(body ->> '$.year' AS INTEGER) AS snapshot_year,
        try_cast(coalesce(body ->> '$.h', '5') AS INTEGER) AS horizon,
        CASE
            WHEN coalesce(json_type(body, '$.year'), '') NOT IN ('BIGINT', 'UBIGINT')
                OR json_type(body, '$.h') NOT IN ('BIGINT', 'UBIGINT')
                OR json_type(body, '$.cities') <> 'ARRAY' THEN 'bad_request'
            WHEN coalesce(horizon, 0) NOT IN (5, 10) THEN 'bad_horizon'
        END AS fault
    FROM bodies
), listed AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS item_no
    FROM judged
    WHERE fault IS NULL
), keyed AS (
    SELECT
        *,
        if(json_type(item) = 'VARCHAR', upper(replace(item ->> '$', 'ß', 'ss')), '') AS capitals,
        trim(regexp_replace(regexp_replace(capitals, '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g'))
            AS city_norm
    FROM listed
)
SELECT
    batch_id, item_no, city_norm, snapshot_year, horizon,
    if(predicted_cagr IS NULL, 'not_found', 'ok') AS status, predicted_cagr
FROM keyed
LEFT JOIN score_snapshots USING (horizon, city_norm, snapshot_year)
UNION ALL
SELECT batch_id, 0, NULL, NULL, NULL, fault, NULL FROM judged WHERE fault IS NOT NULL
