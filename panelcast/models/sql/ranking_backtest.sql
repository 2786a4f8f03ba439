WITH placed AS (
    SELECT
        *,
        row_number() OVER (one_list ORDER BY predicted_cagr DESC, city_norm) <= 50 AS is_pick,
        row_number() OVER (one_list ORDER BY y_cagr DESC, city_norm) <= 50 AS is_winner,
        (rank() OVER (one_list ORDER BY predicted_cagr)
            + count(*) OVER (one_list ORDER BY predicted_cagr)) / 2 AS predicted_rank,
        (rank() OVER (one_list ORDER BY y_cagr)
            + count(*) OVER (one_list ORDER BY y_cagr)) / 2 AS realized_rank
    FROM score_snapshots
    WHERE y_cagr IS NOT NULL
    WINDOW one_list AS (PARTITION BY horizon, snapshot_year)
)
SELECT
    horizon, snapshot_year, count(*) AS cities, count(*) FILTER (is_pick AND is_winner) AS hits,
    avg(y_cagr) FILTER (is_pick) AS picks_cagr, avg(y_cagr) AS market_cagr,
    CASE WHEN count(DISTINCT predicted_cagr) > 1 AND count(DISTINCT y_cagr) > 1
        THEN corr(predicted_rank, realized_rank)
    END AS rank_correlation
FROM placed
GROUP BY ALL
