"""Tests that serving queries scan only the required years and row groups (synthetic data)."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from panelcast import cli
from panelcast.models.leaves import LeafModel
from panelcast.serving import jobs
from panelcast.serving.published import (
    FORECAST_LAYOUT,
    ForecastTable,
    forecast_regions,
    build_region_snapshots,
)
from panelcast.sources.tables import (
    BATCH_REQUESTS,
    FORECAST_REQUESTS,
    MODEL_LEAVES,
    PRICE_UPDATES,
)
from tests.builders import (
    make_arrow_table,
    city,
    save,
    make_constant_growth_prices,
    make_wide_table,
)
from tests.comparison import collect_sorted
from tests.storage import collect_scan_metrics

CITIES, YEARS, GROUP_ROWS = 1000, 6, 100


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Model that predicts 0.01 for prices below 900 and 0.03 for prices of 900 or more."""
    leaves = [
        (horizon, horizon, 0, None, None, None, None, 0.01) for horizon in (5, 10)
    ]
    leaves += [
        (-horizon, horizon, 1, 900.0, None, None, None, 0.02) for horizon in (5, 10)
    ]
    path = tmp_path_factory.mktemp("model") / "leaves.parquet"
    return save(make_arrow_table(MODEL_LEAVES.schema, leaves), path)


@pytest.fixture(scope="module")
def published(spark, model, tmp_path_factory):
    """Forecast table of even region IDs. Price is `id` in version 1, `1000 - id` in version 2."""
    path = tmp_path_factory.mktemp("forecasts")
    table = ForecastTable(
        spark, str(path), replace(FORECAST_LAYOUT, group_rows=GROUP_ROWS)
    )
    leaf_model = LeafModel(MODEL_LEAVES.read(spark, model))
    for price_expr in ("id", "1000 - id"):
        year_expr = "explode(array(2000, 2001, 2005, 2006, 2010)) AS year"
        columns = "id AS region_id", year_expr, f"double({price_expr}) AS price_level"
        annual_df = spark.range(0, 1000, 2).selectExpr(*columns)
        forecasts_df = forecast_regions(build_region_snapshots(annual_df), leaf_model)
        table.publish(table.draft(forecasts_df))
    return path


def test_ranking_scans_only_requested_year_and_version(spark, published):
    def get_top_regions(version_no):
        ranking_df = ForecastTable(spark, str(published)).ranking(
            2001, 5, 2, version_no
        )
        scan = collect_scan_metrics(
            ranking_df.select("rank_no", "region_id", "is_current"), published
        )
        assert scan.rows <= 500
        return sorted(scan.result)

    assert get_top_regions(1) == [(1, 900, False), (2, 902, False)]
    assert get_top_regions(None) == get_top_regions(2) == [(1, 0, True), (2, 2, True)]


def test_region_lookup_scans_one_row_group_per_ranking(spark, published):
    scan = collect_scan_metrics(
        jobs.look_up_region(spark, str(published), 444), published
    )
    assert len(scan.result) == 4 and scan.rows <= 4 * GROUP_ROWS
    assert (
        collect_scan_metrics(
            jobs.look_up_region(spark, str(published), 445), published
        ).rows
        == 0
    )


def test_missing_table_and_unknown_version_raise_descriptive_errors(
    spark, published, tmp_path
):
    with pytest.raises(FileNotFoundError, match="the forecast table"):
        jobs.read_forecasts(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="no version 3 .* the latest is 2"):
        jobs.read_forecasts(spark, str(published), 3)


def test_publish_ignores_abandoned_draft_and_versions_can_be_restored(
    spark, model, tmp_path
):
    years = range(2000, 2006)
    path = str(tmp_path / "forecasts")
    prices = make_wide_table(
        [city(name, make_constant_growth_prices(800, 0, years)) for name in "AB"], years
    )
    updates = make_arrow_table(
        PRICE_UPDATES.schema, [(1, 102, "B", "TX", "", "2000-12", 950.0, None)]
    )
    prices_path = save(prices, tmp_path / "wide.parquet")
    updates_path = save(updates, tmp_path / "up.parquet")

    assert jobs.publish_forecasts(spark, prices_path, model, path) == 1
    table = ForecastTable(spark, path)
    table.draft(table.read().limit(1))
    assert (
        cli.main(
            [
                "publish-forecasts",
                prices_path,
                model,
                path,
                "--updates-path",
                updates_path,
            ]
        )
        == 0
    )
    assert collect_sorted(
        jobs.rank_regions(spark, path, 2000, length=1), "region_id"
    ) == [(102,)]
    assert jobs.restore_forecasts(spark, path, 1) == 3
    assert collect_sorted(
        table.history(), "version_no", "rank_no", "region_id", "is_current"
    ) == [
        *[(1, 1, 101, False), (1, 2, 102, False)],
        *[(2, 1, 102, False), (2, 2, 101, False)],
        *[(3, 1, 101, True), (3, 2, 102, True)],
    ]
