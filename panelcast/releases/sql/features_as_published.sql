WITH known AS (
    SELECT *
    FROM (
        SELECT *, unnest(['2025-10-01', '2026-04-01', '2026-10-01']::DATE[]) AS known_on
        FROM (FROM valid_updates UNION ALL BY NAME FROM base_prices)
    )
    WHERE published_at IS NULL OR epoch_us(published_at) < epoch_us(known_on)
    QUALIFY zhvi IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY known_on, region_id, month_label
        ORDER BY published_at DESC NULLS LAST, update_id DESC
    )
), yearly AS (
    SELECT
        known_on, region_id, month_label[:4]::INTEGER AS price_year,
        max(month_label) AS last_month, arg_max(zhvi, month_label) AS price
    FROM known
    GROUP BY ALL
)
SELECT
    now.known_on, now.region_id, now.last_month AS month_label, now.price AS price_level,
    CASE WHEN past.price > 0 AND now.price > 0 THEN pow(now.price / past.price, 1 / 3) - 1 END
        AS price_momentum_3y
FROM yearly now
LEFT JOIN yearly past
    ON past.known_on = now.known_on AND past.region_id = now.region_id
    AND past.price_year = now.price_year - 3
QUALIFY now.price_year = max(now.price_year) OVER (PARTITION BY now.known_on, now.region_id)
