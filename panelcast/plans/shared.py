"""Intermediate results shared by the named queries, built from the tables in a data directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.split import split_by_year
from panelcast.models.store import GrowthModel, load_model
from panelcast.operators.side_by_side import run_concurrently
from panelcast.prices.annual import city_year_ends
from panelcast.prices.jobs import store_matrices
from panelcast.prices.snapshots import HORIZONS, MATRIX_COLUMNS, snapshots
from panelcast.schools.deliveries import judged_records, school_layouts
from panelcast.schools.scores import clean_results, weighted_index
from panelcast.sources.scratch import create_temp_dir
from panelcast.sources.tables import (
    HOME_VALUES,
    MODEL_LEAVES,
    SCHOOL_LINES,
    SCHOOL_RESULTS,
)


def load_year_ends(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load year-end prices for eligible cities, with `extra_cols` from each price's source row."""
    return city_year_ends(HOME_VALUES.load(spark, data_dir), carry=extra_cols)


def load_matrices(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Build the snapshot matrices for both horizons, with `extra_cols` from each snapshot year."""
    return snapshots(load_year_ends(spark, data_dir, *extra_cols)).select(
        *MATRIX_COLUMNS, *extra_cols
    )


def stage_matrices(spark: SparkSession, data_dir: str) -> str:
    """Write the matrices for both horizons to a temporary directory and return its path."""
    matrix_dir = create_temp_dir(spark, "matrices")
    store_matrices(load_year_ends(spark, data_dir), matrix_dir).all_results()
    return matrix_dir


def load_split(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the complete snapshots, each assigned to the training or test set."""
    return split_by_year(load_matrices(spark, data_dir, *extra_cols))


def load_saved_model(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> GrowthModel:
    """Load the saved model used by the serving queries."""
    return load_model(spark, MODEL_LEAVES.path(data_dir), horizons)


def load_scored(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the matrices and add the saved model's `predicted_cagr`."""
    return _load_and_score(
        spark, data_dir, lambda: load_matrices(spark, data_dir, *extra_cols)
    )


def load_scored_split(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load the train/test split and add the saved model's `predicted_cagr`."""
    return _load_and_score(
        spark, data_dir, lambda: load_split(spark, data_dir, *extra_cols)
    )


def load_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the education index from the raw school files."""
    lines = SCHOOL_LINES.load(spark, data_dir)
    return weighted_index(judged_records(lines, school_layouts(lines)))


def load_result_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the education index from the school results table."""
    return weighted_index(clean_results(SCHOOL_RESULTS.load(spark, data_dir)))


def _load_and_score(
    spark: SparkSession, data_dir: str, load_features: Callable[[], DataFrame]
) -> DataFrame:
    df, model = run_concurrently(
        spark, load_features, lambda: load_saved_model(spark, data_dir)
    )
    return model.score(df)
