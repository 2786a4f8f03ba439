WITH cases AS (
    SELECT *, ln(price_level) AS x, price_momentum_3y AS y FROM temporal_split WHERE horizon = 5
), scales AS (
    SELECT
        if(min(x) < max(x), stddev_pop(x), 1) AS x_scale,
        if(min(y) < max(y), stddev_pop(y), 1) AS y_scale
    FROM cases
), subjects AS (
    SELECT * FROM yearly_features
    QUALIFY snapshot_year = max(snapshot_year) OVER (PARTITION BY city_norm)
        AND price_momentum_3y IS NOT NULL
), pairs AS (
    SELECT
        subjects.city_norm, cases.city_norm AS case_city, cases.snapshot_year AS case_year,
        sqrt(
            (x / x_scale - ln(subjects.price_level) / x_scale) ** 2
            + (y / y_scale - subjects.price_momentum_3y / y_scale) ** 2
        ) AS distance,
        y_cagr AS case_cagr
    FROM subjects, cases, scales
    WHERE case_city <> subjects.city_norm AND case_year + 5 <= subjects.snapshot_year
)
SELECT
    city_norm,
    row_number() OVER (PARTITION BY city_norm ORDER BY distance, case_city, case_year)::INTEGER
        AS rank_no,
    case_city, case_year, distance, case_cagr
FROM pairs
QUALIFY rank_no <= 10
