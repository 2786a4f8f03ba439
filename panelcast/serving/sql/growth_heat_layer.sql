WITH scales AS (
    SELECT horizon, snapshot_year, greatest(0.12, max(predicted_cagr)) AS heat_scale
    FROM score_snapshots
    GROUP BY ALL
), points AS (
    SELECT
        horizon, snapshot_year, rank_no, city_norm, predicted_cagr, lat, lon, heat_scale,
        least(1, greatest(0, predicted_cagr / heat_scale)) AS intensity,
        len([e FOR e IN [0.03, 0.06, 0.09, 0.12] IF e <= predicted_cagr])::INTEGER AS band
    FROM growth_map_layer
    JOIN scales USING (horizon, snapshot_year)
)
SELECT *, ['#4575b4', '#91bfdb', '#ffffbf', '#fdae61', '#d73027'][band + 1] AS color FROM points
