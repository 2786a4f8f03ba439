-- One row per source row and month column; zhvi is null unless finite.
SELECT
    * EXCLUDE (month_column, cell),
    replace(month_column[3:], '_', '-') AS month_label,
    month_column[3:6]::INTEGER AS year,
    CASE WHEN isfinite(cell) THEN cell END AS zhvi
FROM home_values
UNPIVOT INCLUDE NULLS (cell FOR month_column IN (COLUMNS('^m_\d{4}_\d{2}$')))
