"""Test the school jobs end to end using synthetic schools and results."""

import csv
from datetime import UTC, datetime

import pytest
from panelcast.schools.corrections import SchoolStore
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.outputs import read_parquet
from panelcast.sources.tables import SCHOOL_RESULTS
from tests.builders import make_df, save
from tests.comparison import collect_sorted
from tests.storage import record_shuffles

FILES = {
    "scores_2019_campus.csv": [
        "City,Total Students,% Meets Grade Level,% Masters Grade Level",
        "St. Birch,100,60,20",
        "ST BIRCH,300,40,10",
        'St. Birch,"1,200",50,50',
        "St. Birch,50,*,10",
        ",10,30,10",
    ],
    "scores_2020_district.csv": [
        "masters,year,city,meets,enrollment",
        "30,2021,Alder,70,200",
        "30,,Alder,70,200",
    ],
    "undated.csv": ["city,enrollment,meets,masters", "Alder,1,1,1"],
}


@pytest.fixture
def drop_folder(tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    for name, lines in FILES.items():
        (landing_dir / name).write_text("\n".join(lines), encoding="utf-8-sig")
    return str(landing_dir)


@pytest.mark.parametrize("stop_after", ["results_by_city", "index"])
def test_retried_correction_rewrites_only_affected_city_years(
    spark, tmp_path, monkeypatch, stop_after
):
    def make_results_df(load_year, *school_cities):
        common_fields = 2020, "10", "50", "30", datetime(load_year, 1, 1, tzinfo=UTC)
        rows = [
            (10 * load_year + school, school, "campus", city, *common_fields)
            for school, city in school_cities
        ]
        return make_df(spark, SCHOOL_RESULTS.schema, rows)

    def apply_then_fail(table, batch_id, df):
        original_apply(table, batch_id, df)
        if table.path.endswith(stop_after):
            raise RuntimeError("stopped for the test")

    store = SchoolStore(spark, str(tmp_path))
    original_apply = KeyedTable.apply
    store.apply("first", make_results_df(2020, (1, "Old"), (2, "New"), (3, "Other")))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(KeyedTable, "apply", apply_then_fail)
        store.apply("fix", make_results_df(2021, (1, "New")))
    store.apply("fix", make_results_df(2021, (1, "New")))
    assert collect_sorted(store.index.read(), "city_norm", "result_count") == [
        ("NEW", 2),
        ("OTHER", 1),
    ]
    (rewritten_dir,) = (tmp_path / "index").glob("000000002-*")
    assert collect_sorted(spark.read.parquet(str(rewritten_dir)), "city_norm") == [
        ("NEW",),
        ("OLD",),
    ]


def test_batch_shuffles_results_once_and_skips_unaffected_years(
    spark, tmp_path, monkeypatch, configure
):
    def make_result_rows(year, school_ids):
        common_fields = year, "10", "50", "30", datetime(2025, 1, 1, tzinfo=UTC)
        return [
            (1000 * year + i, i, "campus", f"City {i % 5}", *common_fields)
            for i in school_ids
        ]

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = SchoolStore(spark, str(tmp_path), buckets=2)
    initial_rows = make_result_rows(2019, range(500)) + make_result_rows(2020, [99])
    store.apply("first", make_df(spark, SCHOOL_RESULTS.schema, initial_rows))
    shuffles = record_shuffles(spark, monkeypatch)
    store.apply(
        "second",
        make_df(spark, SCHOOL_RESULTS.schema, make_result_rows(2020, range(100))),
    )
    assert max(num_rows for _, num_rows in shuffles) == 100
    assert [
        num_rows
        for columns, num_rows in shuffles
        if "pct_meets" in columns and num_rows > 1
    ] == [100]


@pytest.mark.parametrize(
    "order", [("first", "empty", "fix"), ("fix", "first", "empty")]
)
def test_corrections_handle_null_keys_duplicates_and_invalid_rows(
    spark, tmp_path, order
):
    def make_result_row(result_id, school_id, city, year=2020, enrollment="10"):
        loaded_at = datetime(2021 + result_id // 10, 1, 1, tzinfo=UTC)
        return (
            result_id,
            school_id,
            "campus",
            city,
            year,
            enrollment,
            "50",
            "30",
            loaded_at,
        )

    initial_rows = [
        make_result_row(1, 1, "Spoilt"),
        make_result_row(2, 2, None),
        make_result_row(3, 3, "Undated", year=None),
        make_result_row(4, None, "Kept"),
        make_result_row(5, 5, "Kept"),
        make_result_row(6, 5, "Kept", year=2019),
    ]
    corrections = [
        make_result_row(11, 1, "Spoilt", enrollment="*"),
        make_result_row(12, 2, "Passed"),
        make_result_row(13, 2, "Kept", enrollment="20"),
        make_result_row(14, 3, "Dated", year=None),
        make_result_row(15, None, None),
        make_result_row(4, None, "Kept"),
    ]
    batches = {"first": 2 * initial_rows, "empty": [], "fix": 2 * corrections}
    store = SchoolStore(spark, str(tmp_path), buckets=2)
    for batch_id in order:
        store.apply(batch_id, make_df(spark, SCHOOL_RESULTS.schema, batches[batch_id]))
    assert collect_sorted(
        store.index.read(), "city_norm", "year", "enrollment", "result_count"
    ) == [
        ("", 2020, 10, 1),
        ("KEPT", 2019, 10, 1),
        ("KEPT", 2020, 40, 3),
    ]
    for table in (store.results, store.by_city):
        assert collect_sorted(table.read(), "result_id") == [
            (i,) for i in (4, 5, 6, 11, 13, 14, 15)
        ]
