"""Test the serving entry points against stored feature matrices."""

import json

import numpy as np
import pytest

from panelcast.models.attribution import explain
from panelcast.models.leaves import LeafModel
from panelcast.plans.shared import stage_matrices
from panelcast.serving import comparables, jobs, maps, queries, rankings, requests
from panelcast.sources.tables import CITY_COORDS, MODEL_LEAVES
from tests.awkward_tables import write_tables
from tests.builders import make_arrow_table, make_df, save
from tests.comparison import run_reference_sql, collect_sorted
from tests.storage import current


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return stage_matrices(spark, data_dir), MODEL_LEAVES.path(data_dir)


def test_rank_respects_years_horizons_and_length(spark, stored, caplog):
    ranking_df = jobs.rank(spark, *stored, years=[1990, 2015], horizons=[5], length=2)
    assert collect_sorted(ranking_df, "horizon", "snapshot_year", "rank_no") == [
        (5, 2015, 1),
        (5, 2015, 2),
    ]
    assert "no rows for 1990" in caplog.text


def test_predict_city_matches_ranking_forecast(spark, stored):
    (prediction,) = jobs.predict_city(spark, *stored, " große föhre!", 2004).collect()
    ranked_row = (
        jobs.rank(spark, *stored, [2004], [5])
        .where("city_norm = 'GROSSE FHRE'")
        .first()
    )
    assert prediction.predicted_cagr == ranked_row.predicted_cagr
    assert (prediction.price_momentum_3y, ranked_row.price_momentum_3y) == (0.0, None)
    assert jobs.predict_city(spark, *stored, "Nowhere", 2004).count() == 0


def test_rank_rejects_unsupported_horizons_and_missing_artifacts(
    spark, stored, tmp_path
):
    matrices_dir, model_path = stored
    with pytest.raises(ValueError, match="Horizons"):
        jobs.rank(spark, matrices_dir, model_path, horizons=[7])
    with pytest.raises(FileNotFoundError, match="5-year matrix"):
        jobs.rank(spark, str(tmp_path), model_path)
    with pytest.raises(FileNotFoundError, match="saved model"):
        jobs.rank(spark, matrices_dir, str(tmp_path / "absent"))


def test_map_markers_rejects_duplicate_cities_in_coordinates(spark, stored, tmp_path):
    duplicates = make_arrow_table(
        CITY_COORDS.schema, [("ALDER", 1.0, 1.0), ("ALDER", 2.0, 2.0)]
    )
    with pytest.raises(ValueError, match="'ALDER' more than once"):
        jobs.map_markers(spark, *stored, save(duplicates, tmp_path / "coords.parquet"))


def test_published_records_match_ranking_and_exclude_label(
    spark, data_dir, stored, tmp_path
):
    jobs.publish_rankings(spark, *stored, str(tmp_path))
    part_files = current(tmp_path).glob("part-*")
    records = [json.loads(line) for file in part_files for line in file.open()]
    expected = [
        {
            "city": row["city_norm"],
            "year": row["snapshot_year"],
            "horizon_years": row["horizon"],
            "predicted_cagr": row["predicted_cagr"],
            "features": {
                "price_level": row["price_level"],
                "price_momentum_3y": pytest.approx(row["price_momentum_3y"]),
            },
        }
        for row in run_reference_sql("rank_cities", data_dir).to_pylist()
    ]

    def sort_key(record):
        return record["city"], record["year"], record["horizon_years"]

    assert sorted(records, key=sort_key) == sorted(expected, key=sort_key)
    assert any(record["features"]["price_momentum_3y"] is None for record in records)


def test_duplicate_json_keys_use_last_value(spark):
    # These payloads are synthetic.
    payloads = [
        '{"cities": ["A"], "year": 2015, "x": 1, "x": 2}',
        '{"cities": ["A", {"k": 1, "k": 2}], "year": 2015}',
        '{"cities": ["A"], "year": "soon", "year": 2010}',
        '{"cities": ["A"], "year": 2010, "year": "soon"}',
    ]
    batches_df = make_df(
        spark, "batch_id bigint, payload string", enumerate(payloads)
    ).repartition(2)
    assert collect_sorted(requests.explode_batch_requests(batches_df)) == [
        (0, 1, "A", 2015, 5, None),
        (1, 1, "A", 2015, 5, None),
        (1, 2, "", 2015, 5, None),
        (2, 1, "A", 2010, 5, None),
        (3, 0, None, None, None, "bad_request"),
    ]


def test_legend_bins_points_by_inclusive_lower_bound(spark):
    rows = [(5, 2015, cagr) for cagr in (-0.2, 0.0, 0.019, 0.02, 0.08, 0.5)]
    points_df = make_df(
        spark, "horizon int, snapshot_year int, predicted_cagr double", rows
    )
    legend_df = maps.build_legend(points_df)
    assert collect_sorted(legend_df, "band", "markers") == list(
        enumerate([1, 0, 2, 1, 0, 0, 2])
    )


def test_turnover_compares_rankings_year_over_year(spark):
    cities_by_year = {2010: "AB", 2011: "BC", 2013: "CD"}
    rows = [
        (5, year, rank, city)
        for year in cities_by_year
        for rank, city in enumerate(cities_by_year[year], start=1)
    ]
    ranking_df = make_df(
        spark, "horizon int, snapshot_year int, rank_no int, city_norm string", rows
    )
    assert collect_sorted(rankings.compute_turnover(ranking_df)) == [
        (5, 2011, "A", None, 1, "left"),
        (5, 2011, "B", 1, 2, "stayed"),
        (5, 2011, "C", 2, None, "entered"),
    ]


def test_unanswered_requests_include_failure_reason(spark, data_dir):
    assert collect_sorted(queries.unanswered_cities(spark, data_dir)) == [
        ("", "unknown_city", 1, None),
        ("ADLER", "unknown_city", 1, "ALDER"),
        ("ALDER", "no_price", 1, None),
        ("ALDER", "outcome_unknown", 1, None),
        ("PAIR", "not_eligible", 1, None),
    ]


def test_attribution_splits_interaction_effect_between_features(spark):
    model = LeafModel(
        make_df(spark, MODEL_LEAVES.schema, [(1, 5, 1, 10.0, None, 1.0, None, 8.0)])
    )
    feature_schema = "horizon int, price_level double, price_momentum_3y double"
    background_df = make_df(
        spark, feature_schema, [(5, 10, 1), (5, 10, 0), (5, 10, 0), (5, 0, 0)]
    )
    cities_df = make_df(
        spark,
        f"city_norm string, snapshot_year int, {feature_schema}",
        [("A", 1, 5, 20, 2)],
    )
    assert collect_sorted(explain(model.score(cities_df), background_df, model)) == [
        (5, "A", 1, 8, 2, 1, 5)
    ]


def test_nearest_cases_match_brute_force_with_many_duplicate_points(spark, monkeypatch):
    monkeypatch.setattr(comparables, "_SUBJECTS_PER_TASK", 10)
    rng = np.random.default_rng(4)
    points = np.c_[rng.lognormal(12, 0.5, 3000), rng.normal(0.03, 0.04, 3000)]
    points[::3] = points[0]
    rows = [
        (f"C{i // 10:03d}", 2000 + i % 10, *point, i) for i, point in enumerate(points)
    ]
    query_rows = [(city, 2003 + i % 13, *point, i) for city, _, *point, i in rows[::10]]
    schema = (
        "city_norm string, snapshot_year int, price_level double, price_momentum_3y double,"
        " y_cagr double"
    )
    actual_df = comparables.find_nearest_cases(
        make_df(spark, schema, query_rows), make_df(spark, schema, rows)
    )

    scaled = np.c_[np.log(points[:, 0]), points[:, 1]]
    scaled, expected = scaled / scaled.std(axis=0), []
    for city, year, *_, query_idx in query_rows:
        nearest = np.argsort(
            np.linalg.norm(scaled - scaled[query_idx], axis=1), kind="stable"
        )
        eligible = [i for i in nearest if rows[i][0] != city and rows[i][1] + 5 <= year]
        expected += [(city, rank, i) for rank, i in enumerate(eligible[:10], start=1)]
    assert collect_sorted(actual_df, "city_norm", "rank_no", "case_cagr") == expected
