"""Tests that every query with a reference SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from panelcast.catalog import get_query_registry
from panelcast.definitions import definitions
from panelcast.operators.skew import MAX_BROADCAST_SETTING
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_table, run_reference_sql

QUERIES = get_query_registry()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions()]
ORDERED_QUERIES = [
    "answer_rank_requests",
    "feature_drift",
    "forecast_intervals",
    "metro_growth_summary",
    "price_revision_history",
    "ranking_backtest",
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@contextmanager
def started(request, spark, data_dir):
    """Submit queries for the selected tests that use this fixture, and yield their futures by name.

    On small tables, stage scheduling dominates runtime, so it pays to run a few queries concurrently.
    """

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df, df.toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    with started(request, spark, sample_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    with started(request, non_utc_session, awkward_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    with started(request, spark, empty_dir) as futures:
        yield futures


def check(spark, name, data_dir):
    assert_same_table(
        QUERIES[name](spark, data_dir).toArrow(), run_reference_sql(name, data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample, sample_dir, capsys, name):
    df, actual = on_sample[name].result()
    assert_same_table(actual, run_reference_sql(name, sample_dir))
    df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(on_awkward, awkward_dir, name):
    _, actual = on_awkward[name].result()
    assert_same_table(actual, run_reference_sql(name, awkward_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(on_empty, empty_dir, name):
    _, actual = on_empty[name].result()
    assert_same_table(actual, run_reference_sql(name, empty_dir))


@pytest.mark.parametrize("limit", ["0", "100000"])
@pytest.mark.parametrize("name", ["filter_eligible_cities", "filter_price_files"])
def test_matches_sql_with_skew_aware_join(spark, sample_dir, configure, name, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(MAX_BROADCAST_SETTING, limit)
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_with_sliced_groups(spark, sample_dir, slice_all_groups, name):
    check(spark, name, sample_dir)
