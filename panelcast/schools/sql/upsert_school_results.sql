WITH current_results AS (
    SELECT result_id
    FROM school_results
    QUALIFY school_id IS NULL OR row_number()
        OVER (PARTITION BY school_id, school_year ORDER BY loaded_at DESC, result_id DESC) = 1
)
SELECT
    city_norm, year,
    weighted_avg((meets_rate + masters_rate) / 2, pupils) AS edu_index,
    weighted_avg(meets_rate, pupils) AS meets,
    weighted_avg(masters_rate, pupils) AS masters,
    sum(pupils) AS enrollment,
    count(*) AS result_count
FROM usable_results
JOIN current_results USING (result_id)
GROUP BY city_norm, year
