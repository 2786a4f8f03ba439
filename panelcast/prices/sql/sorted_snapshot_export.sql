SELECT
    horizon,
    row_number() OVER (PARTITION BY horizon ORDER BY city_norm, snapshot_year) AS export_no,
    * EXCLUDE (horizon)
FROM build_snapshot_matrices
