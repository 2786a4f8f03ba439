SELECT
    city_norm, year,
    weighted_avg((pct_meets + pct_masters) / 2, enrollment) AS edu_index,
    weighted_avg(pct_meets, enrollment) AS meets,
    weighted_avg(pct_masters, enrollment) AS masters,
    sum(enrollment) AS enrollment
FROM school_file_rows
WHERE verdict = 'ok'
GROUP BY city_norm, year
