"""Price and matrix stores, updated incrementally one batch at a time."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.growth import compound_growth
from panelcast.operators.side_by_side import run_concurrently
from panelcast.prices.snapshots import FEATURES, LABEL, momentum, snapshots
from panelcast.prices.wide import split_months
from panelcast.releases.updates import (
    CHANGE_SCHEMA,
    PRICE_KEYS,
    VERSION_COLUMNS,
    base_years,
    is_valid,
    latest_changes,
)
from panelcast.sources import files
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import PRICE_UPDATES

BASE = "base"
_SNAPSHOT_KEYS = ["horizon", "region_id", "snapshot_year"]
_SOURCE_PRICE_COLUMNS = ("price_before", "price_level", "price_after")


def change_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest update per region and month, including withdrawals."""
    return KeyedTable(spark, path, CHANGE_SCHEMA, PRICE_KEYS, VERSION_COLUMNS)


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding invalid updates, stored as received."""
    return KeyedTable(spark, path, PRICE_UPDATES.schema, ["update_id"])


class PriceStore:
    """A long price table stored as a write-once base plus incremental changes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.base = KeyedTable(
            spark,
            files.join_path(path, BASE),
            "region_id bigint, month_label string, zhvi double",
            PRICE_KEYS,
        )
        self.changes = change_table(spark, files.join_path(path, "changes"))
        self.quarantine = quarantine_table(spark, files.join_path(path, "quarantine"))

    def store_base(self, wide_df: DataFrame) -> None:
        """Store a wide table's prices by region and month, unless a base already exists."""
        self.base.apply(BASE, split_months(base_years(wide_df)))

    def apply(self, batch_id: str, updates: DataFrame) -> None:
        """Merge a batch's inserts, updates and deletes, and quarantine invalid rows."""
        run_concurrently(
            updates.sparkSession,
            lambda: self.changes.apply(batch_id, latest_changes(updates)),
            lambda: self.quarantine.apply(
                batch_id, updates.where(~is_valid()).distinct()
            ),
        )

    def read(self) -> DataFrame:
        """Return the current prices with their source `update_id`, which is null for base rows."""
        changes = self.changes.read().drop("published_at")
        unchanged = self.base.read().join(changes, list(PRICE_KEYS), "left_anti")
        return unchanged.unionByName(
            changes.where("zhvi IS NOT NULL"), allowMissingColumns=True
        )


class MatrixStore:
    """Per-region snapshot matrices. Each row stores its source prices for change detection."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            path,
            "horizon int, region_id bigint, snapshot_year int, price_before double,"
            " price_level double, price_after double, price_momentum_3y double, y_cagr double",
            _SNAPSHOT_KEYS,
            live="price_level IS NOT NULL",
        )

    def store_base(self, annual_prices: DataFrame) -> None:
        """Build and store per-region matrices from annual prices, unless they already exist."""
        self.table.apply(BASE, snapshots(annual_prices, "region_id"))

    def refresh(self, annual_prices: DataFrame, regions: DataFrame) -> DataFrame:
        """Rebuild the distinct `regions` from their new annual prices; store and return changes.

        Each change is an 'insert', 'update' or 'delete'; deletes have null values. Nothing is
        written if nothing changed.
        """
        source_prices = F.struct(*_SOURCE_PRICE_COLUMNS)
        existing = self.table.read().join(regions, "region_id", "left_semi")
        before = existing.select(*_SNAPSHOT_KEYS, source_prices.alias("before"))
        after = snapshots(annual_prices, "region_id").select(
            *_SNAPSHOT_KEYS, source_prices.alias("after")
        )
        change_kind = (
            F.when(F.col("before").isNull(), "insert")
            .when(F.col("after").isNull(), "delete")
            .otherwise("update")
        )
        # Shuffle only prices for the comparison, then compute growth for the changed rows.
        label = compound_growth(
            F.col("price_level"), F.col("price_after"), F.col("horizon")
        )
        changes = materialize(
            after.join(before, _SNAPSHOT_KEYS, "full")
            .where("NOT before <=> after")
            .select(*_SNAPSHOT_KEYS, "after.*", change_kind.alias("change_kind"))
            .withColumns(
                {"price_momentum_3y": momentum(F.col("price_before")), LABEL: label}
            )
        )
        if not changes.isEmpty():
            self.table.apply(f"refresh-{uuid.uuid4().hex}", changes)
        return changes.select(*_SNAPSHOT_KEYS, "change_kind", *FEATURES, LABEL)

    def read(self) -> DataFrame:
        """Return the current matrices."""
        return self.table.read().select(*_SNAPSHOT_KEYS, *FEATURES, LABEL)
