SELECT row_no, month_label, city_norm, year, zhvi, edu_index, meets, masters, enrollment
FROM build_price_panel
LEFT JOIN (SELECT * FROM build_education_index WHERE city_norm <> '') USING (city_norm, year)
