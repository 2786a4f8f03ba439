WITH yearly AS (
    SELECT stage, region_id, month_label[:4]::INTEGER AS year, arg_max(zhvi, month_label) AS price
    FROM (
        SELECT 'before' AS stage, region_id, month_label, zhvi FROM base_prices
        UNION ALL
        SELECT 'after', region_id, month_label, zhvi FROM merge_price_updates
    )
    GROUP BY ALL
), matrices AS (
    SELECT
        now.stage, later.year - now.year AS horizon, now.region_id, now.year AS snapshot_year,
        past.price AS past, now.price AS price, later.price AS later
    FROM yearly now
    JOIN yearly later USING (stage, region_id)
    LEFT JOIN yearly past
        ON past.stage = now.stage AND past.region_id = now.region_id AND past.year = now.year - 3
    WHERE horizon IN (5, 10)
)
SELECT
    horizon, region_id, snapshot_year,
    CASE WHEN b.stage IS NULL THEN 'insert' WHEN a.stage IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind,
    a.price AS price_level,
    CASE WHEN a.past > 0 AND a.price > 0 THEN pow(a.price / a.past, 1 / 3) - 1 END
        AS price_momentum_3y,
    CASE WHEN a.price > 0 AND a.later > 0 THEN pow(a.later / a.price, 1 / horizon) - 1 END AS y_cagr
FROM (SELECT * FROM matrices WHERE stage = 'before') b
FULL JOIN (SELECT * FROM matrices WHERE stage = 'after') a USING (horizon, region_id, snapshot_year)
WHERE a.past IS DISTINCT FROM b.past
    OR a.price IS DISTINCT FROM b.price
    OR a.later IS DISTINCT FROM b.later
