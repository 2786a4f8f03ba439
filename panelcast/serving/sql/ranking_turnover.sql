WITH previous AS (
    SELECT horizon, snapshot_year + 1 AS snapshot_year, city_norm, rank_no AS previous_rank_no
    FROM rank_cities
)
SELECT
    horizon, snapshot_year, city_norm, rank_no, previous_rank_no,
    CASE WHEN previous_rank_no IS NULL THEN 'entered' WHEN rank_no IS NULL THEN 'left' ELSE 'stayed'
    END AS move
FROM rank_cities
FULL JOIN previous USING (horizon, snapshot_year, city_norm)
WINDOW one_list AS (PARTITION BY horizon, snapshot_year)
QUALIFY count(rank_no) OVER one_list > 0 AND count(previous_rank_no) OVER one_list > 0
