SELECT DISTINCT request_id, search_key, lat, lon
FROM forecast_requests
JOIN city_name_keys ON raw_name = city
JOIN city_coords ON city_key = search_key
WHERE endpoint = 'search' AND search_key <> ''
