"""Published updates to monthly prices: new months, revisions and withdrawals.

Updates are deduplicated per region and month by latest publication time, then highest id. This
depends only on row values, so arrival order, batching and duplicates never affect the result.
"""

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import (
    parse_month_label,
    label_year,
    month_label,
    to_utc_date,
)
from panelcast.functions.names import city_key
from panelcast.functions.numbers import finite_or_null
from panelcast.operators.ordering import OrderedGroups, has_large_group, latest_per_key
from panelcast.operators.skew import repartition_scan
from panelcast.prices.annual import last_prices
from panelcast.prices.snapshots import FEATURES, latest_snapshots
from panelcast.prices.wide import (
    WideLayout,
    merge_years,
    pack_price_series,
    split_years,
)

PRICE_KEYS = ("region_id", "month_label")
VERSION_COLUMNS = ("published_at", "update_id")
CHANGE_SCHEMA = "region_id bigint, month_label string, zhvi double, published_at timestamp, update_id bigint"
NAME_VERSION_COLUMNS = ("is_update", *VERSION_COLUMNS)
NAME_SCHEMA = (
    "region_id bigint, city_norm string, is_update boolean, published_at timestamp,"
    " update_id bigint"
)
_REGION_YEAR = ["region_id", "year"]


def is_valid() -> Column:
    """Return whether an update's label starts with a valid YYYY-MM month; never null."""
    return F.col("month_label").rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])").eqNullSafe(True)


def valid_changes(updates: DataFrame) -> DataFrame:
    """Return valid updates with months normalized to YYYY-MM and a null `zhvi` for withdrawals."""
    return updates.where(is_valid()).select(
        "region_id",
        F.substring("month_label", 1, 7).alias("month_label"),
        finite_or_null(F.col("zhvi")).alias("zhvi"),
        *VERSION_COLUMNS,
    )


def latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each region and month."""
    return latest_per_key(valid_changes(updates), PRICE_KEYS, VERSION_COLUMNS)


def base_years(wide_df: DataFrame) -> DataFrame:
    """Reshape a wide table into the base for updates: twelve `prices` per region and year."""
    packed = pack_price_series(repartition_scan(wide_df, "row_no")).select(
        "region_id", "row_no", "prices"
    )
    return merge_years(split_years(packed, WideLayout.of(wide_df).years), "region_id")


def upsert_year_prices(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest changes into `base_years`, adding new years. Withdrawals become NaN."""
    return _apply_patch(base.join(_build_patches(changes), _REGION_YEAR, "full"))


def source_names(wide_df: DataFrame) -> DataFrame:
    """Return a wide table's names. `NAME_VERSION_COLUMNS` sorts them by row, before any update."""
    layout = WideLayout.of(wide_df)
    name_expr = layout.name if layout.has_names else "NULL"
    version_exprs = (
        "false AS is_update",
        "timestamp(NULL) AS published_at",
        "bigint(row_no) AS update_id",
    )
    return wide_df.selectExpr(
        "bigint(region_id) AS region_id",
        f"string({name_expr}) AS region_name",
        *version_exprs,
    )


def published_names(updates: DataFrame) -> DataFrame:
    """Return the region names from valid updates, with their `NAME_VERSION_COLUMNS`."""
    valid_updates = updates.where(is_valid())
    return valid_updates.selectExpr(
        "region_id", "region_name", "true AS is_update", *VERSION_COLUMNS
    )


def latest_names(names: DataFrame) -> DataFrame:
    """Return each region's latest non-null name, conforming to `NAME_SCHEMA`."""
    non_null_names = names.where("region_name IS NOT NULL")
    latest = latest_per_key(non_null_names, ["region_id"], NAME_VERSION_COLUMNS)
    return latest.select(
        "region_id", city_key("region_name").alias("city_norm"), *NAME_VERSION_COLUMNS
    )


def region_cities(wide_df: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Map named regions to `city_norm` using the latest valid update, else the last source row."""
    names = source_names(wide_df)
    if updates is not None:
        names = names.union(published_names(updates))
    return latest_names(names).select("region_id", "city_norm")


def revision_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each monthly price. Unchanged values add no version."""
    changes = valid_changes(updates)
    is_skewed = has_large_group(changes, PRICE_KEYS)
    # Duplicates are filtered out as unchanged anyway, but a large run of them can't be split
    # into slices, so deduplicate skewed input first.
    ordered = OrderedGroups.of(
        changes.distinct() if is_skewed else changes,
        PRICE_KEYS,
        VERSION_COLUMNS,
        is_skewed,
    )
    return (
        ordered.previous("before", F.struct("zhvi"))
        .where(F.expr("before IS NULL OR NOT before.zhvi <=> zhvi"))
        .number("version_no")
        .following("valid_to", F.col("published_at"))
        .result()
        .selectExpr(
            *PRICE_KEYS,
            "int(version_no) AS version_no",
            "update_id",
            "zhvi",
            "published_at AS valid_from",
            "valid_to",
        )
    )


def features_as_of(
    wide_df: DataFrame, updates: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Return each region's latest features as of the start of each date, in UTC."""
    keys = ["known_on", "region_id"]
    known_on = F.explode(
        F.array(*[F.lit(day.isoformat()).cast("date") for day in set(dates)])
    )
    published = (
        valid_changes(repartition_scan(updates, "update_id"))
        .withColumn("known_on", known_on)
        .where(to_utc_date(F.col("published_at")) < F.col("known_on"))
    )
    changes = latest_per_key(published, [*keys, "month_label"], VERSION_COLUMNS)
    # Use one join for all dates, so the base's shuffle size doesn't grow with the number of dates.
    by_date = F.map_from_entries(F.collect_list(F.struct("known_on", "patch"))).alias(
        "by_date"
    )
    patches = _build_patches(changes, "known_on").groupBy(*_REGION_YEAR).agg(by_date)
    with_patches = (
        base_years(wide_df)
        .join(patches, _REGION_YEAR, "full")
        .withColumn("known_on", known_on)
        .withColumn("patch", F.try_element_at("by_date", "known_on"))
    )
    label = month_label(F.col("snapshot_year"), F.col("month")).alias("month_label")
    latest = latest_snapshots(last_prices(_apply_patch(with_patches)), keys)
    return latest.select(*keys, label, *FEATURES)


def _build_patches(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Build a `patch` per region and year that maps changed months to prices, NaN if withdrawn."""
    label = F.col("month_label")
    price = F.coalesce("zhvi", F.lit(math.nan))
    patch = F.map_from_entries(
        F.collect_list(F.struct(parse_month_label(label), price))
    )
    year = label_year(label).alias("year")
    return changes.groupBy("region_id", year, *extra_keys).agg(patch.alias("patch"))


def _apply_patch(year_prices: DataFrame) -> DataFrame:
    months_sql = ", ".join(
        f"coalesce(patch[{month}], prices[{month - 1}])" for month in range(1, 13)
    )
    patched = F.expr(f"if(patch IS NULL, prices, array({months_sql}))")
    return year_prices.withColumn("prices", patched).drop("patch")
