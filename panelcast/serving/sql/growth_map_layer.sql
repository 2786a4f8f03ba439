SELECT
    horizon, snapshot_year, rank_no, city_norm, predicted_cagr, lat, lon,
    len([e FOR e IN [-0.05, 0, 0.02, 0.04, 0.06, 0.08] IF e <= predicted_cagr])::INTEGER AS band,
    ['#4b6cb7', '#88a8d8', '#c7c7c7', '#fee08b', '#fdae61', '#f46d43', '#d73027'][band + 1]
        AS color,
    least(30, greatest(6, 6 + 200 * predicted_cagr)) AS radius,
    printf('%.1f%%', round(predicted_cagr * 1000) / 10) AS growth_text
FROM ranked_forecasts
JOIN city_coords ON city_key = city_norm
WHERE rank_no <= 200
