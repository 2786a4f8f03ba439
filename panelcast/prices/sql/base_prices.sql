-- One price per region and month: that of the last source row which has one.
SELECT region_id, month_label, year, arg_max(zhvi, row_no) AS zhvi
FROM source_cells
WHERE zhvi IS NOT NULL
GROUP BY ALL
