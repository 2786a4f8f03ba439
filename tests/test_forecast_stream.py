"""Tests that the forecast stream picks up renames, new features and new models (synthetic data)."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from panelcast import cli
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import MODEL_LEAVES, PRICE_UPDATES, RANGED_LEAVES
from panelcast.streaming.prices import get_forecast_table, track_forecasts
from tests.builders import (
    make_arrow_table,
    city,
    save,
    make_constant_growth_prices,
    make_wide_table,
)
from tests.comparison import collect_sorted

EXTRA_FEATURE = "new jobs.%"
CITY_FEATURES_SCHEMA = f"city_norm string, year int, `{EXTRA_FEATURE}` int, note string"
YEARS = range(2000, 2005)


@pytest.fixture
def base(spark, tmp_path):
    """Base price table with regions 101 to 105. Region 105 has a null name."""
    cities = [
        city(name, make_constant_growth_prices(800, 0, YEARS))
        for name in ("A", "B", "A", "A", None)
    ]
    return save(make_wide_table(cities, YEARS), tmp_path / "base.parquet")


@pytest.fixture
def echoing_model(spark, tmp_path):
    """Model whose prediction equals the extra feature, for integers from 0 to 9."""
    columns = StructType.fromDDL(RANGED_LEAVES.schema).names
    common = {
        "horizon": 5,
        "features": ["price_level", EXTRA_FEATURE],
        "highs": [None] * 2,
    }
    leaves = [
        {
            **common,
            "leaf_id": i,
            "tree_no": i,
            "lows": [None, float(i)],
            "leaf_value": 1.0,
        }
        for i in range(1, 10)
    ]
    rows = [[leaf[name] for name in columns] for leaf in leaves]
    return save(
        make_arrow_table(RANGED_LEAVES.schema, rows), tmp_path / "leaves.parquet"
    )


def write_price_updates(path, *updates):
    """Write (publication day, region ID, name, month, price) updates and return the directory."""
    rows = [
        (day, region_id, name, "TX", "North", month, price, datetime(2006, 1, day))
        for day, region_id, name, month, price in updates
    ]
    save(make_arrow_table(PRICE_UPDATES.schema, rows), path)
    return str(path.parent)


def read_forecasts(spark, store_dir):
    return dict(
        collect_sorted(
            get_forecast_table(spark, store_dir).read(), "region_id", "predicted_cagr"
        )
    )


def test_features_are_joined_on_latest_region_name_and_year(
    spark, base, echoing_model, tmp_path
):
    rows = [
        ("A", 2003, 1, ""),
        ("A", 2005, 2, ""),
        ("B", 2004, 3, ""),
        (None, 2004, 9, ""),
    ]
    features_path = save(
        make_arrow_table(CITY_FEATURES_SCHEMA, rows), tmp_path / "figures.parquet"
    )
    renamed = (9, 103, "b.", "2004-12", 900.0)
    next_year = (8, 104, None, "2005-01", 900.0)
    feed_dir = write_price_updates(tmp_path / "feed/a.parquet", renamed, next_year)
    store_dir = str(tmp_path / "store")
    command = [
        "stream-forecasts",
        feed_dir,
        base,
        echoing_model,
        store_dir,
        "--figures-path",
        features_path,
    ]
    assert cli.main([*command, "--buckets", "2"]) == 0
    assert read_forecasts(spark, store_dir) == {101: 1, 102: 3, 103: 3, 104: 2, 105: 0}

    late = (2, 103, "A", "2004-11", 850.0)
    invalid = (20, 101, "B", "soon", 850.0)
    write_price_updates(
        tmp_path / "feed/b.parquet", late, invalid, (21, 104, None, "2005-01", None)
    )
    save(
        make_arrow_table(CITY_FEATURES_SCHEMA, [*rows[:2], ("B", 2004, 7, "")]),
        tmp_path / "figures.parquet",
    )
    assert cli.main(command) == 0
    assert read_forecasts(spark, store_dir) == {101: 1, 102: 7, 103: 7, 104: 1, 105: 0}


def test_all_regions_are_rescored_only_when_model_changes(spark, tmp_path, monkeypatch):
    def write_model(growth):
        leaves = [(1, 5, 0, *[None] * 4, growth), (2, 5, 1, 850.0, *[None] * 3, 1.0)]
        return save(
            make_arrow_table(MODEL_LEAVES.schema, leaves),
            tmp_path / f"{growth}.parquet",
        )

    def apply_then_fail(table, batch, df, apply=KeyedTable.apply):
        apply(table, batch, df)
        raise RuntimeError("stopped for the test")

    regions = make_wide_table(
        [city(None, make_constant_growth_prices(800, 0, YEARS))] * 5, YEARS
    )
    base_path = save(regions.drop_columns("region_name"), tmp_path / "base.parquet")
    feed_dir = write_price_updates(
        tmp_path / "feed/a.parquet", (1, 101, "A", "2004-12", 900.0)
    )
    first_model = write_model(2.0)
    second_model = write_model(4.0)
    store_dir = str(tmp_path / "store")
    track_forecasts(spark, feed_dir, base_path, first_model, store_dir, buckets=2)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(KeyedTable, "apply", apply_then_fail)
        track_forecasts(spark, feed_dir, base_path, second_model, store_dir)
    assert read_forecasts(spark, store_dir) == {101: 5, 102: 4, 103: 4, 104: 4, 105: 4}

    track_forecasts(spark, feed_dir, base_path, first_model, store_dir)
    assert read_forecasts(spark, store_dir) == {101: 3, 102: 2, 103: 2, 104: 2, 105: 2}
    paths_before = set(tmp_path.glob("store/forecasts/*"))
    track_forecasts(spark, feed_dir, base_path, first_model, store_dir)
    assert set(tmp_path.glob("store/forecasts/*")) == paths_before


@pytest.mark.parametrize(
    "schema, rows, fault",
    [
        (
            CITY_FEATURES_SCHEMA,
            [("A", 2003, 1, ""), ("A", 2003, 2, "")],
            "more than once",
        ),
        ("city_norm string, year int, other int", [], "needs .*new jobs"),
        (f"city_norm string, year int, `{EXTRA_FEATURE}` string", [], "no numbers"),
        (f"city_norm string, `{EXTRA_FEATURE}` int", [], "need city_norm, year"),
    ],
)
def test_invalid_features_are_rejected_before_any_write(
    spark, base, echoing_model, tmp_path, schema, rows, fault
):
    features_path = save(make_arrow_table(schema, rows), tmp_path / "figures.parquet")
    feed_dir = write_price_updates(tmp_path / "feed/a.parquet")
    store_dir = tmp_path / "store"
    with pytest.raises(ValueError, match=fault):
        track_forecasts(
            spark,
            feed_dir,
            base,
            echoing_model,
            str(store_dir),
            figures_path=features_path,
        )
    assert not store_dir.exists()
