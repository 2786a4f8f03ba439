WITH levels AS (
    SELECT
        org_level, city_norm, year, sum(pupils) AS enrollment,
        weighted_avg((meets_rate + masters_rate) / 2, pupils) AS edu_index
    FROM usable_results
    GROUP BY org_level, city_norm, year
)
SELECT
    city_norm, year,
    CASE
        WHEN district.org_level IS NULL THEN 'campus_only'
        WHEN campus.org_level IS NULL THEN 'district_only'
        ELSE 'both'
    END AS coverage,
    campus.enrollment AS campus_enrollment, district.enrollment AS district_enrollment,
    campus.edu_index AS campus_index, district.edu_index AS district_index
FROM (SELECT * FROM levels WHERE org_level = 'campus') campus
FULL JOIN (SELECT * FROM levels WHERE org_level = 'district') district USING (city_norm, year)
