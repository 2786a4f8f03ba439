"""Backtests of a model's city rankings and map bands against realized growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.growth import MARKER_BANDS, Bands
from panelcast.operators.ordering import OrderedGroups, has_large_group, top_per_group
from panelcast.sources.scratch import materialize

_HORIZON_YEAR_KEYS = ["horizon", "snapshot_year"]


def backtest_rankings(scored_df: DataFrame, top_k: int = 50) -> DataFrame:
    """Compute top-k performance and overall rank correlation per horizon and year."""
    labeled_df = materialize(
        scored_df.where("y_cagr IS NOT NULL").select(
            *_HORIZON_YEAR_KEYS, "city_norm", "predicted_cagr", "y_cagr"
        )
    )
    predicted_top = top_per_group(
        labeled_df, _HORIZON_YEAR_KEYS, [-F.col("predicted_cagr"), "city_norm"], top_k
    )
    actual_top = top_per_group(
        labeled_df, _HORIZON_YEAR_KEYS, [-F.col("y_cagr"), "city_norm"], top_k
    ).select(*_HORIZON_YEAR_KEYS, "city_norm", F.lit(True).alias("won"))
    top_k_metrics = (
        predicted_top.join(actual_top, [*_HORIZON_YEAR_KEYS, "city_norm"], "left")
        .groupBy(*_HORIZON_YEAR_KEYS)
        .agg(F.count("won").alias("hits"), F.avg("y_cagr").alias("picks_cagr"))
    )
    return top_k_metrics.join(
        _compute_market_stats(labeled_df), _HORIZON_YEAR_KEYS
    ).select(
        *_HORIZON_YEAR_KEYS,
        "cities",
        "hits",
        "picks_cagr",
        "market_cagr",
        "rank_correlation"
    )


def _compute_market_stats(labeled_df: DataFrame) -> DataFrame:
    """Compute the city count, mean growth and Spearman correlation per horizon and year.

    Tied rows are aggregated into counts before ranking, so large ties don't skew a single task.
    """
    is_large = has_large_group(labeled_df, _HORIZON_YEAR_KEYS)
    city_count = F.col("cities")
    pair_counts = labeled_df.groupBy(
        *_HORIZON_YEAR_KEYS, "predicted_cagr", "y_cagr"
    ).agg(F.count("*").alias("cities"))
    stats_by_prediction = (
        OrderedGroups.of(pair_counts, _HORIZON_YEAR_KEYS, ["y_cagr"], is_large)
        .mid_rank("growth_rank", city_count)
        .totals(all_cities=city_count)
        .result()
        .withColumn("y", F.expr("growth_rank - (all_cities + 1) / 2"))
        .groupBy(*_HORIZON_YEAR_KEYS, "all_cities", "predicted_cagr")
        .agg(
            F.sum(city_count).alias("cities"),
            F.sum(city_count * F.col("y_cagr")).alias("growth"),
            F.sum(city_count * F.col("y")).alias("y"),
            F.sum(city_count * F.col("y") * F.col("y")).alias("yy"),
        )
    )
    correlation_sql = "try_divide(sum(x * y), sqrt(sum(cities * x * x) * sum(yy)))"
    return (
        OrderedGroups.of(
            stats_by_prediction, _HORIZON_YEAR_KEYS, ["predicted_cagr"], is_large
        )
        .mid_rank("prediction_rank", city_count)
        .result()
        .withColumn("x", F.expr("prediction_rank - (all_cities + 1) / 2"))
        .groupBy(*_HORIZON_YEAR_KEYS)
        .agg(
            F.sum(city_count).alias("cities"),
            (F.sum("growth") / F.sum(city_count)).alias("market_cagr"),
            F.expr(correlation_sql).alias("rank_correlation"),
        )
    )


def band_confusion_matrix(
    scored_df: DataFrame, bands: Bands = MARKER_BANDS
) -> DataFrame:
    """Compute the confusion matrix of predicted versus realized growth bands per horizon."""
    counts = (
        scored_df.where("y_cagr IS NOT NULL")
        .groupBy(
            "horizon",
            bands.number(F.col("predicted_cagr")).alias("predicted_band"),
            bands.number(F.col("y_cagr")).alias("realized_band"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    predicted_total = F.sum("row_count").over(
        Window.partitionBy("horizon", "predicted_band")
    )
    return counts.withColumn("share", F.col("row_count") / predicted_total)
