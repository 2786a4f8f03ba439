"""Named model queries over a directory of tables. New models are saved in scratch space."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models import accuracy, backtest, experiments, inspection, split
from panelcast.models.boosting import feature_order, predict
from panelcast.models.features import SNAPSHOT_KEYS, training_features
from panelcast.models.store import load_fitted, load_ranges
from panelcast.operators.side_by_side import map_concurrently
from panelcast.plans.shared import (
    load_matrices,
    load_result_index,
    load_saved_model,
    load_scored,
    load_scored_split,
    load_split,
    stage_matrices,
)
from panelcast.prices.snapshots import FEATURES, HORIZONS, LABEL
from panelcast.sources.scratch import materialize, create_temp_dir
from panelcast.sources.summaries import build_summary_table
from panelcast.sources.tables import MODEL_LEAVES

_SCHOOL_FEATURES = ("edu_index", "enrollment")
_SERVED_SCHEMA = (
    "horizon int, city_norm string, snapshot_year int, side string, feature_names array<string>,"
    " feature_values array<double>, y_cagr double, predicted_cagr double, no_school_cagr double"
)


def _load_five_year_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_by_year(load_matrices(spark, data_dir).where("horizon = 5"))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each horizon's complete rows into earlier training years and later test years."""
    return load_split(spark, data_dir).select(*SNAPSHOT_KEYS, "side", *FEATURES, LABEL)


def gapped_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by year, excluding rows from training if their labels overlap the test years."""
    split_df = split.split_by_year(load_matrices(spark, data_dir), leave_gap=True)
    return split_df.select(
        *SNAPSHOT_KEYS, split.label_year().alias("label_year"), "side"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift between the training and test years."""
    return split.train_test_drift(load_split(spark, data_dir))


def score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every city, year and horizon with the saved model."""
    return load_scored(spark, data_dir)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model's test errors with a baseline that extrapolates momentum."""
    return accuracy.errors_by_horizon(load_scored_split(spark, data_dir))


def forecast_error_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the metros and cities where the saved model has the largest errors."""
    return accuracy.errors_by_metro(load_scored_split(spark, data_dir, "metro"))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals for the test years, calibrated on training residuals."""
    return accuracy.with_intervals(load_scored_split(spark, data_dir)).select(
        *SNAPSHOT_KEYS, "predicted_cagr", LABEL, "half_width", "covered"
    )


def holdout_error_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate uncertainty in the saved model's test MAE with a cluster bootstrap by city."""
    return accuracy.bootstrap_mae(load_scored_split(spark, data_dir))


def metro_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear regression per metro as a local baseline for the tree model."""
    return accuracy.fit_metro_regressions(load_split(spark, data_dir, "metro"))


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year's top picks against the market, and predicted against actual ranks."""
    return backtest.backtest_rankings(load_scored(spark, data_dir))


def growth_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of predicted versus actual map growth bands."""
    return backtest.band_confusion_matrix(load_scored(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's feature importance by ablation."""
    model = load_saved_model(spark, data_dir)
    return inspection.feature_ablation_importance(load_split(spark, data_dir), model)


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's test error after each boosting iteration."""
    leaves = MODEL_LEAVES.load(spark, data_dir)
    return inspection.error_by_tree_count(load_split(spark, data_dir), leaves)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with each new model before and after a save/load round trip."""
    split_df = load_split(spark, data_dir)
    return experiments.score_model_round_trip(
        split_df, create_temp_dir(spark, "models")
    ).select(*SNAPSHOT_KEYS, LABEL, "fitted_cagr", "loaded_cagr")


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five-year model, retraining for each test year on the labels known by then."""
    return experiments.walk_forward(_load_five_year_split(spark, data_dir))


def tune_growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the five-year model's depth and tree count without using the test years."""
    return experiments.tune(_load_five_year_split(spark, data_dir))
