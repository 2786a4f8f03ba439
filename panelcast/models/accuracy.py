"""Forecast error metrics, breakdowns and uncertainty estimates for the test years.

`scored_df` is the output of `split_by_year` with a model's `predicted_cagr` column added.
"""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import root_mean_square, has_multiple_values
from panelcast.models.split import IS_TEST, IS_TRAIN
from panelcast.operators.ordering import OrderedGroups
from panelcast.operators.skew import with_group_stats

_HASH_RANGE = 2**53
_MAX_DRAWS = 17


def error() -> Column:
    """Return the signed forecast error: predicted minus actual growth."""
    return F.col("predicted_cagr") - F.col("y_cagr")


def errors_by_horizon(scored_df: DataFrame) -> DataFrame:
    """Compute test error metrics per horizon, with the RMSE of a naive momentum baseline."""
    baseline = root_mean_square(F.col("price_momentum_3y") - F.col("y_cagr")).alias(
        "momentum_rmse"
    )
    return scored_df.where(IS_TEST).groupBy("horizon").agg(*_error_metrics(), baseline)


def errors_by_metro(scored_df: DataFrame) -> DataFrame:
    """Compute test metrics per horizon and metro, with the city and year of the largest error."""
    worst = F.min(F.struct(-F.abs(error()), "city_norm", "snapshot_year"))
    return (
        scored_df.where(IS_TEST)
        .groupBy("horizon", "metro")
        .agg(
            *_error_metrics(),
            worst["city_norm"].alias("worst_city"),
            worst["snapshot_year"].alias("worst_year"),
        )
    )


def with_intervals(
    scored_df: DataFrame, coverage: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Return the test rows with a prediction interval `half_width` and a `covered` flag.

    The half-width is the `coverage` quantile of the horizon's absolute training errors, taken as
    an exact order statistic. `covered` indicates whether the row's own error is within it.
    """
    sort_cols = ["half_width", "city_norm", "snapshot_year"]
    train_errors = scored_df.where(IS_TRAIN).withColumn("half_width", F.abs(error()))
    quantile_rank = (
        f"(misses * {coverage.numerator} - 1) div {coverage.denominator} + 1"
    )
    width_by_horizon = (
        OrderedGroups.of(
            train_errors.select("horizon", *sort_cols), ["horizon"], sort_cols
        )
        .number("place")
        .totals(misses=F.lit(1))
        .result()
        .where(f"place = {quantile_rank}")
        .select("horizon", "half_width")
    )
    return (
        scored_df.where(IS_TEST)
        .join(F.broadcast(width_by_horizon), "horizon", "left")
        .withColumn("covered", F.abs(error()) <= F.col("half_width"))
    )


def bootstrap_mae(
    scored_df: DataFrame, num_resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Compute the test MAE per horizon and its standard error from a city-level Poisson bootstrap.

    Each city's weight in each resample is a Poisson draw derived from a hash, so tasks need no
    shared state and the result is deterministic.
    """
    city_errors = (
        scored_df.where(IS_TEST)
        .groupBy("horizon", "city_norm")
        .agg(F.sum(F.abs(error())).alias("missed"), F.count("*").alias("rows"))
    )
    # Resample 0 is the original sample.
    is_original = F.col("resample") == 0
    mae_by_resample = (
        city_errors.withColumn(
            "city_hash", F.xxhash64(F.lit(seed), "horizon", "city_norm")
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn(
            "chance", F.expr(f"pmod(xxhash64(city_hash, resample), {_HASH_RANGE})")
        )
        .withColumn("draws", F.when(is_original, 1).otherwise(_poisson_draw("chance")))
        .groupBy("horizon", "resample")
        .agg(
            F.sum("draws").alias("cities"),
            F.expr("try_divide(sum(draws * missed), sum(draws * rows))").alias("mae"),
        )
    )
    std_error = F.stddev(F.when(~is_original, F.col("mae")))
    return mae_by_resample.groupBy("horizon").agg(
        F.max(F.when(is_original, F.col("cities"))).alias("cities"),
        F.max(F.when(is_original, F.col("mae"))).alias("mae"),
        F.coalesce(std_error, F.lit(0.0)).alias("mae_std_error"),
    )


def fit_metro_regressions(split_df: DataFrame) -> DataFrame:
    """Fit an OLS regression of growth on momentum per horizon and metro, and report test RMSE."""
    group_keys = ["horizon", "metro"]
    train_momentum = F.when(F.expr(IS_TRAIN), F.col("price_momentum_3y"))
    fitted_df = with_group_stats(
        split_df,
        group_keys,
        ["city_norm"],
        F.regr_slope("y_cagr", train_momentum).alias("slope"),
        F.regr_intercept("y_cagr", train_momentum).alias("intercept"),
        has_multiple_values(train_momentum).alias("has_line"),
    ).where("has_line")
    test_error = F.when(
        F.expr(IS_TEST), F.expr("intercept + slope * price_momentum_3y - y_cagr")
    )
    return fitted_df.groupBy(*group_keys).agg(
        F.count_if(F.expr(IS_TRAIN)).alias("train_rows"),
        F.count_if(F.expr(IS_TEST)).alias("test_rows"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        root_mean_square(test_error).alias("test_rmse"),
    )


def _error_metrics() -> list[Column]:
    return [
        F.count("*").alias("test_rows"),
        root_mean_square(error()).alias("rmse"),
        F.avg(F.abs(error())).alias("mae"),
        F.avg(error()).alias("bias"),
    ]


def _poisson_draw(uniform_col: str) -> Column:
    """Sample Poisson(1) by inverse CDF from a column that is uniform over the hash range."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_DRAWS)
    )
    cases = [
        f"WHEN {uniform_col} < {int(cumulative_prob * _HASH_RANGE)} THEN {count}"
        for count, cumulative_prob in enumerate(cdf)
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE {_MAX_DRAWS} END")
