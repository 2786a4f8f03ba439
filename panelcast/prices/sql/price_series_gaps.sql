WITH placed AS (
    SELECT
        *,
        count(zhvi) OVER (PARTITION BY row_no ORDER BY month_label) AS prices_so_far,
        count(zhvi) OVER (PARTITION BY row_no) AS prices_in_row,
        count(zhvi) OVER (PARTITION BY row_no, year) AS prices_in_year
    FROM source_cells
)
SELECT
    row_no, region_id, min(month_label) AS gap_start, max(month_label) AS gap_end,
    count(*)::INTEGER AS gap_months,
    (count(DISTINCT year) FILTER (prices_in_year = 0))::INTEGER AS years_lost
FROM placed
WHERE zhvi IS NULL AND prices_so_far BETWEEN 1 AND prices_in_row - 1
GROUP BY row_no, region_id, prices_so_far
