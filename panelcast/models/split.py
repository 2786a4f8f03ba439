"""Time-based train/test splits: train on early snapshot years and evaluate on later ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import quoted
from panelcast.operators.ordering import OrderedGroups, has_large_group
from panelcast.prices.snapshots import FEATURES, LABEL
from panelcast.sources.scratch import materialize

TRAIN_FRACTION = 0.7
IS_TRAIN = "side = 'train'"
IS_TEST = "side = 'test'"


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Drop snapshots with a missing feature or label."""
    return df.dropna(subset=[*map(quoted, features), LABEL])


def split_by_year(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    leave_gap: bool = False,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Assign each complete snapshot a `side`: 'train' for a horizon's early years, else 'test'.

    `train_fraction` applies to distinct years, not rows, so a year is never split. With
    `leave_gap`, training rows whose label year is after the first test year are marked 'gap'.
    """
    if not 0 <= train_fraction < 1:
        raise ValueError(
            f"The training share must be at least 0 and below 1, not {train_fraction}"
        )
    complete_df = materialize(complete_rows(df, features))
    horizon_years = (
        complete_df.groupBy("horizon").agg(F.collect_set("snapshot_year")).collect()
    )
    first_test_year = per_horizon(
        {
            horizon: sorted(years)[int(len(years) * train_fraction)]
            for horizon, years in horizon_years
        }
    )
    split_label = F.when(F.col("snapshot_year") >= first_test_year, "test")
    if leave_gap:
        split_label = split_label.when(label_year() > first_test_year, "gap")
    return complete_df.withColumn("side", split_label.otherwise("train"))


def with_split_labels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Like `split_by_year`, but keep snapshots with missing values and mark them 'incomplete'."""
    required_cols = [F.col(quoted(name)) for name in (*features, LABEL)]
    has_missing = F.exists(
        F.array(*required_cols), lambda value: value.isNull() | F.isnan(value)
    )
    incomplete_df = df.where(has_missing).withColumn("side", F.lit("incomplete"))
    return split_by_year(df, features=features).union(incomplete_df)


def label_year() -> Column:
    """Return the year in which a snapshot's label becomes known."""
    return F.col("snapshot_year") + F.col("horizon")


def per_horizon(values: dict[int, float]) -> Column:
    """Look up each row's horizon in `values`, returning null if it is missing."""
    cases = [
        F.when(F.col("horizon") == horizon, value) for horizon, value in values.items()
    ]
    return F.coalesce(*cases, F.lit(None))


def train_test_drift(
    split_df: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL)
) -> DataFrame:
    """Measure each column's distribution drift between the training and test sets.

    `max_gap` is the exact Kolmogorov-Smirnov distance. `outside_rows` counts test rows outside the
    training range, where tree models cannot extrapolate.
    """
    keys = ["horizon", "feature"]
    counts_df = (
        split_df.unpivot(["horizon", "side"], list(columns), "feature", "value")
        .groupBy(*keys, "value")
        .agg(
            F.count_if(F.expr(IS_TRAIN)).alias("train"),
            F.count_if(F.expr(IS_TEST)).alias("test"),
        )
    )
    train_count = F.col("train")
    test_count = F.col("test")
    cumulative_df = (
        OrderedGroups.of(
            counts_df, keys, ["value"], has_large_group(split_df, ["horizon"])
        )
        .running_sums(train_so_far=train_count, test_so_far=test_count)
        .totals(train_rows=train_count, test_rows=test_count)
        .result()
        .where("train_rows > 0 AND test_rows > 0")
    )
    cdf_diff = F.expr("abs(train_so_far / train_rows - test_so_far / test_rows)")
    is_out_of_range = F.expr("train_so_far = 0 OR train_so_far - train = train_rows")
    return cumulative_df.groupBy(*keys).agg(
        (F.sum(F.col("value") * train_count) / F.sum(train_count)).alias("train_mean"),
        (F.sum(F.col("value") * test_count) / F.sum(test_count)).alias("test_mean"),
        F.max(cdf_diff).alias("max_gap"),
        F.sum(F.when(is_out_of_range, test_count).otherwise(0)).alias("outside_rows"),
    )
