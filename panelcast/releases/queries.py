"""Named release queries over a directory of tables. Their stores use temporary directories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.side_by_side import run_concurrently
from panelcast.operators.skew import get_shuffle_partitions
from panelcast.prices.wide import split_months
from panelcast.releases import drawdowns, jobs, updates
from panelcast.releases.stores import PriceStore
from panelcast.sources.replay import split_into_batches
from panelcast.sources.scratch import create_temp_dir
from panelcast.sources.tables import HOME_VALUES, PRICE_UPDATES

# Semiannual as-of dates for point-in-time features.
REPORTING_DATES = (date(2025, 10, 1), date(2026, 4, 1), date(2026, 10, 1))


def merge_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored long price table after merging all releases, revisions and withdrawals."""
    store = PriceStore(spark, create_temp_dir(spark, "prices"))
    releases = split_into_batches(PRICE_UPDATES.load(spark, data_dir), "published_at")

    def apply_releases() -> None:
        for batch_id, release in releases.items():
            store.apply(batch_id, release)

    run_concurrently(
        spark,
        lambda: store.store_base(HOME_VALUES.load(spark, data_dir)),
        apply_releases,
    )
    return store.read()


def refresh_snapshot_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored per-region matrices from the releases and return the changed rows."""
    base_path = HOME_VALUES.path(data_dir)
    updates_path = PRICE_UPDATES.path(data_dir)
    return jobs.refresh_matrices(
        spark, base_path, updates_path, create_temp_dir(spark, "region-matrices")
    )


def republish_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored wide table after all releases: one row per region, including new months."""
    path = create_temp_dir(spark, "home-values")
    jobs.republish_prices(
        spark, HOME_VALUES.path(data_dir), PRICE_UPDATES.path(data_dir), path
    )
    return HOME_VALUES.read(spark, path)


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each monthly price with its validity interval."""
    return updates.revision_history(PRICE_UPDATES.load(spark, data_dir))


def features_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's point-in-time features as of the reporting dates."""
    wide_df = HOME_VALUES.load(spark, data_dir)
    updates_df = PRICE_UPDATES.load(spark, data_dir)
    return updates.features_as_of(wide_df, updates_df, REPORTING_DATES)


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's maximum drawdown, its recovery and the current drawdown."""
    changes = updates.latest_changes(PRICE_UPDATES.load(spark, data_dir))
    year_prices = updates.upsert_year_prices(
        updates.base_years(HOME_VALUES.load(spark, data_dir)), changes
    )
    # Repartition while each year is still one row, so the windows need no further shuffle. An
    # explicit count stops AQE from coalescing these small partitions into tasks with larger sorts.
    by_region = year_prices.repartition(get_shuffle_partitions(spark), "region_id")
    return drawdowns.region_drawdowns(split_months(by_region))
