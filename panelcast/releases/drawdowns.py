"""Drawdown risk metrics: the depth and duration of each region's price declines from a peak."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import is_finite


def region_drawdowns(prices: DataFrame, spike_factor: float = 2.0) -> DataFrame:
    """Compute each region's current and maximum drawdown, with peak, trough and recovery months.

    Only positive prices are used. A price above `spike_factor` times the previous positive price is
    dropped as a data entry error, since it would set a peak that is never reached again. Expects at
    most one row per region and month. All steps share a single shuffle by region.
    """
    price, month = F.col("zhvi"), F.col("month_label")
    window = Window.partitionBy("region_id").orderBy("month_label")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_spike = (price > spike_factor * F.lag(price).over(window)).eqNullSafe(True)
    peak_month = F.max(F.when(price == F.col("peak"), month)).over(window)
    trough_key = F.struct(-F.col("drawdown"), "month_label", "peak", "peak_month")
    series = (
        prices.where(is_finite(price) & (price > 0))
        .select("region_id", "month_label", "zhvi", is_spike.alias("is_spike"))
        .where("NOT is_spike")
        .withColumn("peak", F.max(price).over(window))
        .withColumns({"drawdown": 1 - price / F.col("peak"), "peak_month": peak_month})
        .withColumn(
            "trough", F.min(F.when(F.col("drawdown") > 0, trough_key)).over(full_window)
        )
    )
    is_recovered = (month > F.col("trough.month_label")) & (
        price >= F.col("trough.peak")
    )
    return series.groupBy("region_id").agg(
        F.count("*").cast("int").alias("months"),
        F.max("drawdown").alias("max_drawdown"),
        F.first("trough.peak_month").alias("peak_month"),
        F.first("trough.month_label").alias("trough_month"),
        F.min(F.when(is_recovered, month)).alias("recovery_month"),
        F.max_by("drawdown", month).alias("current_drawdown"),
    )
