WITH counted AS (
    SELECT
        horizon,
        len([e FOR e IN edges IF e <= predicted_cagr])::INTEGER AS predicted_band,
        len([e FOR e IN edges IF e <= y_cagr])::INTEGER AS realized_band,
        count(*) AS row_count
    FROM (SELECT *, [-0.05, 0, 0.02, 0.04, 0.06, 0.08]::DOUBLE[] AS edges FROM score_snapshots)
    WHERE y_cagr IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY horizon, predicted_band) AS share
FROM counted
