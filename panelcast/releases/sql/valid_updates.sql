-- The distinct updates for real months; zhvi is null for a withdrawal.
SELECT DISTINCT
    update_id, region_id, month_label[:7] AS month_label,
    CASE WHEN isfinite(zhvi) THEN zhvi END AS zhvi, published_at
FROM price_updates
WHERE regexp_matches(month_label, '^\d{4}-(0[1-9]|1[0-2])')
