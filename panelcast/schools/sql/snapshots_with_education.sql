SELECT snapshot.*, scores.year AS edu_year, edu_index, enrollment
FROM build_snapshot_matrices snapshot
ASOF LEFT JOIN weighted_school_scores scores
    ON scores.city_norm = snapshot.city_norm AND snapshot.snapshot_year >= scores.year
