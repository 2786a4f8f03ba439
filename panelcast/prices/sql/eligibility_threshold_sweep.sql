WITH tested AS (
    SELECT *, has_metro AND months_present >= min_months AS survives
    FROM (SELECT *, unnest([36, 60, 120, 240]) AS min_months FROM source_histories)
), sized AS (
    SELECT
        *,
        count(DISTINCT region_name) FILTER (survives)
            OVER (PARTITION BY state_code, min_months, metro) AS metro_cities
    FROM tested
)
SELECT
    state_code, min_months, min_cities,
    count(*) FILTER (survives AND metro_cities >= min_cities) AS rows_kept,
    count(DISTINCT metro) FILTER (survives AND metro_cities >= min_cities) AS metros_kept
FROM (SELECT *, unnest([1, 3, 5, 10]) AS min_cities FROM sized)
WHERE state_code IS NOT NULL
GROUP BY ALL
