"""Entry points for price releases. All jobs are idempotent."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.side_by_side import run_concurrently
from panelcast.prices.annual import last_prices
from panelcast.prices.wide import read_wide
from panelcast.releases.republish import current_wide_table
from panelcast.releases.stores import BASE, MatrixStore, PriceStore
from panelcast.releases.updates import base_years, upsert_year_prices, latest_changes
from panelcast.sources import files
from panelcast.sources.outputs import write_parquet
from panelcast.sources.scratch import materialize, materialize_partitioned
from panelcast.sources.tables import PRICE_UPDATES

logger = logging.getLogger(__name__)


def merge_release(
    spark: SparkSession,
    base_path: str,
    release_path: str,
    store_path: str,
    delivery: str,
) -> None:
    """Apply a Parquet release to a `PriceStore`, initialized from the wide base on first use."""
    store = PriceStore(spark, store_path)
    updates = PRICE_UPDATES.read(spark, release_path)
    if not store.base.has(BASE):
        store.store_base(read_wide(spark, base_path))
    store.apply(delivery, updates)


def refresh_matrices(
    spark: SparkSession, base_path: str, updates_path: str, store_path: str
) -> DataFrame:
    """Incrementally refresh a `MatrixStore` with all updates to date and return the changed rows.

    The first call stores the matrices of the wide base. Regions without updates aren't rebuilt.
    """
    updates = PRICE_UPDATES.read(spark, updates_path)
    base = materialize_partitioned(base_years(read_wide(spark, base_path)))
    store = MatrixStore(spark, store_path)
    _, latest_updates = run_concurrently(
        spark,
        lambda: store.store_base(last_prices(base)),
        lambda: materialize(latest_changes(updates)),
    )

    regions = latest_updates.select("region_id").distinct()
    # Upsert within the existing partitions, reducing each year to one price before the next shuffle.
    annual_df = last_prices(
        upsert_year_prices(base.where("region_id IS NOT NULL"), latest_updates)
    )
    return store.refresh(_filter_updated_regions(annual_df, regions), regions)


def republish_prices(
    spark: SparkSession, base_path: str, updates_path: str, output_path: str
) -> int:
    """Write the wide table with all updates applied, for use as the base of a new run."""
    files.require_disjoint_paths(spark, output_path, base_path, updates_path)
    base = read_wide(spark, base_path)
    updates = PRICE_UPDATES.read(spark, updates_path)
    region_count = write_parquet(current_wide_table(base, updates), output_path)
    logger.info("Wrote %d regions to %s", region_count, output_path)
    return region_count


def _filter_updated_regions(annual_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Filter annual prices to the distinct `regions`, plus updates with a null region ID.

    The snapshot windows reuse this shuffle. With a shuffle hash join, each task hashes only its own
    partition of IDs, which avoids sorting the prices twice.
    """
    updated_regions = regions.withColumn("is_updated", F.lit(True)).hint("shuffle_hash")
    flagged = annual_df.join(updated_regions, "region_id", "left")
    return flagged.where("is_updated OR region_id IS NULL").drop("is_updated")
