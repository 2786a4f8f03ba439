SELECT city_norm, year, zhvi AS price_level, month_label, row_no, metro
FROM build_price_panel
WHERE zhvi IS NOT NULL AND city_norm <> ''
QUALIFY row_number() OVER (PARTITION BY city_norm, year ORDER BY month_label DESC, row_no DESC) = 1
