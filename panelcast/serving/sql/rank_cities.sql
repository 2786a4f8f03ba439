SELECT * FROM ranked_forecasts WHERE rank_no <= 50
