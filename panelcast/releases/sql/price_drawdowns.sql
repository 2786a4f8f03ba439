WITH calm AS (
    SELECT region_id, month_label, zhvi
    FROM merge_price_updates
    WHERE zhvi > 0
    QUALIFY coalesce(zhvi <= 2 * lag(zhvi) OVER (PARTITION BY region_id ORDER BY month_label), true)
), series AS (
    SELECT
        *,
        max(zhvi) OVER (PARTITION BY region_id ORDER BY month_label) AS peak,
        1 - zhvi / peak AS drawdown
    FROM calm
), troughs AS (
    SELECT region_id, month_label AS trough, peak AS lost_peak
    FROM series
    WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY drawdown DESC, month_label) = 1
)
SELECT
    region_id, count(*)::INTEGER AS months, max(drawdown) AS max_drawdown,
    max(month_label) FILTER (month_label < trough AND zhvi = lost_peak) AS peak_month,
    any_value(trough) AS trough_month,
    min(month_label) FILTER (month_label > trough AND zhvi >= lost_peak) AS recovery_month,
    arg_max(drawdown, month_label) AS current_drawdown
FROM series
LEFT JOIN troughs USING (region_id)
GROUP BY region_id
