"""Merge releases back into a wide table, the input to the city-level stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import has_text, quoted
from panelcast.operators.ordering import OrderedGroups
from panelcast.prices.wide import WideLayout
from panelcast.releases.updates import (
    VERSION_COLUMNS,
    base_years,
    is_valid,
    upsert_year_prices,
    latest_changes,
)
from panelcast.sources.scratch import materialize


def current_wide_table(wide_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row of prices per region after all updates, adding a column for each new month."""
    layout = WideLayout.of(wide_df)
    changes = materialize(latest_changes(updates))
    new_months = (
        changes.where("zhvi IS NOT NULL").agg(F.collect_set("month_label")).first()[0]
    )
    months = sorted(
        {label[:7] for label in layout.month_labels.values()}.union(new_months)
    )
    price_series = (
        upsert_year_prices(base_years(wide_df), changes)
        .groupBy("region_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "prices"))).alias(
                "_years"
            )
        )
    )
    month_exprs = [
        f"nanvl(_years[{int(year)}][{int(month) - 1}], NULL) AS m_{year}_{month}"
        for year, month in (label.split("-") for label in months)
    ]
    regions = _region_details(wide_df.select(*layout.others()), updates)
    return regions.join(price_series, "region_id").selectExpr(
        *layout.others(), *month_exprs
    )


def _region_details(base_regions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each region's latest non-blank names, numbering new regions after existing ones."""
    records = base_regions.unionByName(
        updates.where(is_valid()), allowMissingColumns=True
    )
    version = F.struct(*VERSION_COLUMNS, "row_no")
    attributes = {
        name: F.col(quoted(name))
        for name in base_regions.columns
        if name != "region_id"
    }
    latest_values = [
        F.max_by(value, F.when(has_text(value.cast("string")), version)).alias(name)
        for name, value in attributes.items()
    ]
    regions = materialize(records.groupBy("region_id").agg(*latest_values))
    max_row_no = regions.agg(F.max("row_no")).first()[0] or 0
    new_regions = (
        OrderedGroups.of(regions.where("row_no IS NULL"), ["row_no"], ["region_id"])
        .number("_place")
        .result()
        .withColumn("row_no", F.col("_place") + max_row_no)
    )
    return regions.where("row_no IS NOT NULL").unionByName(new_regions.drop("_place"))
