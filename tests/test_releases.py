"""Test the price and matrix stores with late, duplicate and partial batches."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from panelcast.prices.annual import last_prices
from panelcast.prices.panel import to_panel
from panelcast.prices.snapshots import snapshots
from panelcast.releases import jobs
from panelcast.releases.drawdowns import region_drawdowns
from panelcast.releases.queries import price_drawdowns, republish_price_table
from panelcast.releases.stores import MatrixStore, PriceStore
from panelcast.releases.updates import base_years, upsert_year_prices, latest_changes
from panelcast.sources.tables import HOME_VALUES, PRICE_UPDATES
from tests.awkward_tables import write_tables
from tests.builders import (
    make_arrow_table,
    city,
    make_df,
    save,
    make_constant_growth_prices,
    make_wide_table,
)
from tests.comparison import assert_same_table, run_reference_sql, collect_sorted
from tests.storage import record_shuffles, collect_shuffle_metrics


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(tmp_path / "tables")


def make_out_of_order_batches(data_dir):
    updates = pq.read_table(PRICE_UPDATES.path(data_dir)).sort_by(
        [("published_at", "descending")]
    )
    return [updates.slice(0, 5), updates.slice(5, 15), updates.slice(18)]


def write_price_tables(output_dir, cities, years, changes):
    """Write synthetic prices and updates, given `changes` as (id, region, month, price) tuples."""
    published_at = datetime(2026, 2, 1, tzinfo=UTC)
    updates = [
        (update_id, region_id, None, None, None, month, price, published_at)
        for update_id, region_id, month, price in changes
    ]
    save(make_wide_table(cities, years), output_dir / "home_values.parquet")
    save(
        make_arrow_table(PRICE_UPDATES.schema, updates),
        output_dir / "price_updates.parquet",
    )
    return str(output_dir)


def test_merge_release_is_order_independent(spark, data_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    releases = make_out_of_order_batches(data_dir)
    for i, release in enumerate([*releases, releases[-1]]):
        path = save(release, tmp_path / f"{i}.parquet")
        jobs.merge_release(
            spark, HOME_VALUES.path(data_dir), path, store_dir, f"release-{i}"
        )
    store = PriceStore(spark, store_dir)
    assert_same_table(
        store.read().toArrow(), run_reference_sql("merge_price_updates", data_dir)
    )
    assert store.quarantine.read().count() == 7


def test_incremental_refresh_matches_full_rebuild(spark, data_dir, tmp_path):
    base_path = HOME_VALUES.path(data_dir)
    feed_dir = tmp_path / "feed"
    store_dir = tmp_path / "store"
    for i, release in enumerate(make_out_of_order_batches(data_dir)):
        save(release, feed_dir / f"{i}.parquet")
        jobs.refresh_matrices(spark, base_path, str(feed_dir), str(store_dir))
    stored_df = MatrixStore(spark, str(store_dir)).read()
    latest_df = latest_changes(PRICE_UPDATES.load(spark, data_dir))
    prices_df = last_prices(
        upsert_year_prices(base_years(HOME_VALUES.load(spark, data_dir)), latest_df)
    )
    assert collect_sorted(stored_df) == collect_sorted(
        snapshots(prices_df, "region_id"), *stored_df.columns
    )

    paths_before = sorted(store_dir.rglob("*"))
    assert (
        jobs.refresh_matrices(spark, base_path, str(feed_dir), str(store_dir)).count()
        == 0
    )
    assert sorted(store_dir.rglob("*")) == paths_before


def refresh(spark, input_dir):
    paths = HOME_VALUES.path(input_dir), PRICE_UPDATES.path(input_dir)
    return jobs.refresh_matrices(spark, *paths, f"{input_dir}/store")


def test_refresh_does_not_shuffle_monthly_prices_or_growth_rates(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    years = range(2010, 2020)
    cities = [
        city(name, make_constant_growth_prices(1000, 0.05, years)) for name in "ABC"
    ]
    shuffles = record_shuffles(spark, monkeypatch)
    for price in (500.0, 600.0):
        input_dir = write_price_tables(
            tmp_path, cities, years, [(1, 101, "2019-12", price)]
        )
        assert collect_sorted(
            refresh(spark, input_dir), "snapshot_year", "change_kind"
        ) == [(2014, "update")]
    columns = {name for names, _ in shuffles for name in names}
    assert "price_level" in columns and not columns & {
        "prices",
        "price_momentum_3y",
        "y_cagr",
    }


def test_refresh_handles_null_regions_duplicates_and_deletes(spark, tmp_path):
    cities = [
        city("Twice", {"2010-12": 9, "2015-06": 320, "2015-12": 1}),
        city("Twice", {"2010-12": 10}, region_id=101),
        city("Withdrawn", {"2010-12": 10, "2015-12": 20}),
        city("Untouched", {"2010-12": 10, "2015-12": 20}),
        city(None, {"2010-12": 10, "2015-12": 20}, region_id=None),
    ]
    years = range(2010, 2016)
    assert refresh(spark, write_price_tables(tmp_path, cities, years, [])).count() == 0
    changes = [
        (1, 101, "2015-12", None),
        (2, 103, "2010-12", None),
        (3, None, "2020-01", 4.0),
        (4, None, "2025-01", 4.0),
        (5, 104, None, 1.0),
    ]
    assert collect_sorted(
        refresh(spark, write_price_tables(tmp_path, cities, years, 2 * changes))
    ) == [
        (5, None, 2020, "insert", 4, None, 0),
        (5, 101, 2010, "update", 10, None, pytest.approx(1)),
        (5, 103, 2010, "delete", None, None, None),
    ]


@pytest.mark.parametrize("tables", ["data_dir", "sample_dir"])
def test_republished_table_matches_merged_prices(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    wide_df = republish_price_table(spark, input_dir)
    prices_df = (
        to_panel(wide_df)
        .where("zhvi IS NOT NULL")
        .select("region_id", "month_label", "zhvi")
    )
    expected = run_reference_sql("merge_price_updates", input_dir).drop_columns(
        "update_id"
    )
    assert_same_table(prices_df.toArrow(), expected)
    assert wide_df.select("row_no").distinct().count() == wide_df.count()


def test_republish_preserves_region_order_and_uses_latest_name(spark, data_dir):
    regions = collect_sorted(
        republish_price_table(spark, data_dir), "row_no", "region_id", "region_name"
    )
    assert regions[:3] == [(1, 101, "Alder"), (2, 102, " alder! "), (3, 103, "Renamed")]
    assert [region_id for _, region_id, _ in regions[-4:]] == [111, 900, 901, 902]


def test_drawdowns_ignore_spikes_and_report_peak_trough_and_recovery_months(spark):
    series = {
        1: [100, 100, 75, 900, 90, -999, 75, 100, 125, 100],
        2: [5, 6],
        3: [8, 0, 4],
        4: [0],
    }
    rows = [
        (region_id, f"2020-{month:02d}", price)
        for region_id, prices in series.items()
        for month, price in enumerate(prices, start=1)
    ]
    prices_df = make_df(
        spark, "region_id bigint, month_label string, zhvi double", rows
    )
    assert collect_sorted(region_drawdowns(prices_df)) == [
        (1, 8, 0.25, "2020-02", "2020-03", "2020-08", pytest.approx(0.2)),
        (2, 2, 0, None, None, None, 0),
        (3, 2, 0.5, "2020-01", "2020-03", None, 0.5),
    ]


def test_drawdowns_shuffle_one_row_per_region_year(spark, tmp_path):
    years = range(2010, 2020)
    cities = [
        city(name, make_constant_growth_prices(1000, 0.05, years)) for name in "ABC"
    ]
    input_dir = write_price_tables(
        tmp_path, cities, years, [(1, 101, "2015-06", 500.0)]
    )
    shuffles = collect_shuffle_metrics(price_drawdowns(spark, input_dir))
    assert max(num_rows for _, num_rows in shuffles) == len(cities) * len(years)


def test_drawdowns_handle_null_regions_duplicates_and_missing_prices(spark, tmp_path):
    cities = [
        city("Twice", {"2019-11": 50, "2019-12": 100, "2020-01": 90}),
        city("Twice", {"2019-11": 100, "2020-03": 10}, region_id=101),
        city(None, {"2019-12": 8}, region_id=None),
        city("Unpriced", {}),
    ]
    changes = [
        (1, 101, "2020-03", None),
        (2, 101, "2021-01", 100.0),
        (3, None, "2020-05", 6.0),
        (4, 900, "2020-01", 7.0),
        (5, 101, None, 1.0),
    ]
    input_dir = write_price_tables(tmp_path, cities, range(2019, 2021), 2 * changes)
    assert collect_sorted(price_drawdowns(spark, input_dir)) == [
        (None, 2, 0.25, "2019-12", "2020-05", None, 0.25),
        (101, 4, pytest.approx(0.1), "2019-12", "2020-01", "2021-01", 0),
        (900, 1, 0, None, None, None, 0),
    ]
