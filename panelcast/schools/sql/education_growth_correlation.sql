SELECT
    horizon, snapshot_year, count(*) AS cities,
    avg(edu_index) AS mean_edu_index, avg(y_cagr) AS mean_cagr,
    CASE WHEN count(DISTINCT edu_index) > 1 AND count(DISTINCT y_cagr) > 1
        THEN corr(y_cagr, edu_index)
    END AS correlation,
    CASE WHEN count(DISTINCT edu_index) > 1 THEN regr_slope(y_cagr, edu_index) END AS slope
FROM snapshots_with_education
WHERE edu_index IS NOT NULL AND y_cagr IS NOT NULL
GROUP BY ALL
