"""Feature column selection: every matrix column that is not a snapshot key or an outcome.

A column added to a matrix is therefore picked up automatically by the next model and its forecasts.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from panelcast.functions.names import quoted
from panelcast.operators.ordering import as_of_join
from panelcast.prices.snapshots import LABEL
from panelcast.sources.csv_files import read_csv
from panelcast.sources.outputs import read_parquet
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import is_parquet_input

SNAPSHOT_KEYS = ("horizon", "city_norm", "snapshot_year")

_KEYS = {*SNAPSHOT_KEYS, "region_id"}
# Matches any horizon's label, the future price it is computed from, and columns derived from them.
_OUTCOME_PATTERN = re.compile(rf"{LABEL}.*|price_after|predicted_cagr|rank_no|side")


def feature_columns(rows: DataFrame) -> list[str]:
    """Return the numeric columns that are neither keys nor outcomes, in schema order."""
    return [
        field.name
        for field in _candidate_feature_fields(rows)
        if isinstance(field.dataType, NumericType)
    ]


def training_features(matrix_df: DataFrame) -> list[str]:
    """Return `feature_columns`, raising on non-numeric candidates instead of skipping them."""
    features = feature_columns(matrix_df)
    if non_numeric_cols := [
        field.name
        for field in _candidate_feature_fields(matrix_df)
        if field.name not in features
    ]:
        raise ValueError(
            f"Features must be numbers, but the matrix also has {non_numeric_cols}"
        )
    if not features or LABEL not in matrix_df.columns:
        raise ValueError(
            f"A matrix needs a feature and {LABEL}, but has only {matrix_df.columns}"
        )
    return features


def model_inputs(
    matrix_df: DataFrame, features: Sequence[str], horizon: int
) -> DataFrame:
    """Select the snapshot keys, the model's features in order, and the label if present."""
    if missing_cols := [
        name for name in features if name not in feature_columns(matrix_df)
    ]:
        raise ValueError(
            f"The {horizon}-year matrix lacks {missing_cols}, which its model needs"
        )
    feature_cols = [F.col(quoted(name)).cast("double").alias(name) for name in features]
    return matrix_df.select(
        *SNAPSHOT_KEYS, *feature_cols, *{LABEL}.intersection(matrix_df.columns)
    )


def with_features_filled(rows: DataFrame) -> DataFrame:
    """Fill missing feature values with 0, matching how the models treat them."""
    return rows.fillna(0.0, list(map(quoted, feature_columns(rows))))


def read_yearly_features(spark: SparkSession, path: str) -> DataFrame:
    """Read yearly city features from Parquet, or from CSV with schema inference."""
    if is_parquet_input(spark, path, "the figures"):
        return read_parquet(spark, path)
    return materialize(read_csv(spark, path, infer_types=True))


def validate_yearly_features(yearly_df: DataFrame) -> DataFrame:
    """Validate yearly features and return the rows with a non-null `city_norm` and `year`.

    Raises ValueError on duplicate (`city_norm`, `year`) keys or columns that can't be features.
    """
    if not {"city_norm", "year"} < set(yearly_df.columns):
        raise ValueError(
            f"Figures need city_norm, year and a value, not {yearly_df.columns}"
        )
    values_df = yearly_df.drop("city_norm", "year")
    if invalid_cols := [
        name for name in values_df.columns if name not in feature_columns(values_df)
    ]:
        raise ValueError(
            f"These columns are no numbers, or are keys or labels: {invalid_cols}"
        )

    year = F.col("year").cast("int").alias("year")
    history_df = yearly_df.select("city_norm", year, *map(quoted, values_df.columns))
    history_df = history_df.dropna(subset=["city_norm", "year"])
    if (
        duplicate := history_df.groupBy("city_norm", "year")
        .count()
        .where("count > 1")
        .first()
    ):
        raise ValueError(
            f"The figures list {duplicate[0]!r} more than once for {duplicate[1]}"
        )
    return history_df


def with_yearly_features(matrix_df: DataFrame, yearly_df: DataFrame) -> DataFrame:
    """Join each snapshot to its city's latest yearly features as of the snapshot year.

    `yearly_df` has one row per `city_norm` and `year`. Its other columns must be valid features,
    and they replace matrix columns of the same name. Unmatched snapshots get nulls.
    """
    history_df = validate_yearly_features(yearly_df).withColumnRenamed("year", "_year")
    base_df = matrix_df.drop(*yearly_df.drop("city_norm", "year").columns)
    return as_of_join(base_df, history_df, "city_norm", "snapshot_year", "_year").drop(
        "_year"
    )


def _candidate_feature_fields(rows: DataFrame) -> list[StructField]:
    named_fields = ((field, field.name.lower()) for field in rows.schema)
    return [
        field
        for field, name in named_fields
        if name not in _KEYS and not _OUTCOME_PATTERN.fullmatch(name)
    ]
