WITH placed AS (
    SELECT
        *,
        count(*) FILTER (side = 'train') OVER up_to / count(*) FILTER (side = 'train') OVER whole
            - count(*) FILTER (side = 'test') OVER up_to
            / count(*) FILTER (side = 'test') OVER whole AS gap,
        value NOT BETWEEN min(value) FILTER (side = 'train') OVER whole
            AND max(value) FILTER (side = 'train') OVER whole AS is_outside
    FROM temporal_split UNPIVOT (value FOR feature IN (price_level, price_momentum_3y, y_cagr))
    WINDOW
        whole AS (PARTITION BY horizon, feature),
        up_to AS (PARTITION BY horizon, feature ORDER BY value)
)
SELECT
    horizon, feature,
    avg(value) FILTER (side = 'train') AS train_mean,
    avg(value) FILTER (side = 'test') AS test_mean,
    max(abs(gap)) AS max_gap,
    count(*) FILTER (is_outside) AS outside_rows
FROM placed
GROUP BY ALL
HAVING count(DISTINCT side) = 2
