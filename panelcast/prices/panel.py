"""Convert a price table to long format: one row per source row and month."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import city_key
from panelcast.functions.numbers import finite_or_null
from panelcast.prices.wide import WideLayout


def to_panel(wide_df: DataFrame) -> DataFrame:
    """Unpivot month columns into rows without a shuffle, preserving all other columns.

    Adds `month_label`, `zhvi` (null unless finite), `year` and the city key `city_norm`. Months
    without a price are retained, and regions are not deduplicated.
    """
    layout = WideLayout.of(wide_df)
    labels = list(layout.month_labels.values())
    packed = wide_df.select(
        *layout.others(),
        city_key(layout.name).alias("_city"),
        layout.cells().alias("_cells"),
    )
    return packed.selectExpr("*", "posexplode_outer(_cells) AS (_place, _cell)").select(
        *layout.others(),
        F.get(_literal_array(labels), "_place").alias("month_label"),
        finite_or_null(F.col("_cell")).alias("zhvi"),
        F.get(
            _literal_array(label[:4] for label in labels).cast("array<int>"), "_place"
        ).alias("year"),
        F.col("_city").alias("city_norm"),
    )


def _literal_array(values: Iterable[str]) -> Column:
    """Build a constant array from one delimited string to avoid hundreds of Spark literals."""
    return F.split(F.lit("\0".join(values)), "\0")
