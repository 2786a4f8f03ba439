SELECT
    city_norm, year,
    weighted_avg((meets_rate + masters_rate) / 2, pupils) AS edu_index,
    weighted_avg(meets_rate, pupils) AS meets,
    weighted_avg(masters_rate, pupils) AS masters,
    sum(pupils) AS enrollment,
    count(*) AS result_count
FROM usable_results
GROUP BY city_norm, year
