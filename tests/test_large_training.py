"""Tests that training on large datasets uses the fast paths without changing results."""

import gc
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from panelcast.models import boosting, experiments
from panelcast.models.boosting import (
    BoostingSettings,
    fit_trees,
    holdout_errors,
    predict,
)
from panelcast.models.split import split_by_year
from panelcast.models.store import load_fitted
from panelcast.prices.snapshots import FEATURES

FEW_BINS = BoostingSettings(trees=4, bins=24)


@pytest.fixture(scope="module")
def crowd(spark):
    """Three years of data for 50,000 synthetic cities. Growth tracks momentum at low prices."""
    df = spark.range(0, 150_000, numPartitions=2).selectExpr(
        "5 AS horizon",
        "concat('CITY ', id div 3) AS city_norm",
        "int(2000 + id % 3) AS snapshot_year",
        "1e5 + 4e5 * rand(10) AS price_level",
        "0.2 * rand(20) - 0.1 AS price_momentum_3y",
    )
    growth_expr = "if(price_level < 3e5, price_momentum_3y, 0.05) + 0.005 * randn(30)"
    return df.withColumn("y_cagr", F.expr(growth_expr)).localCheckpoint()


@pytest.fixture
def walked(monkeypatch):
    """Record the DataFrames scored row by row through GBTRegressionModel.transform."""
    inputs = []
    original_transform = GBTRegressionModel.transform

    def spy_transform(model, df):
        inputs.append(df)
        return original_transform(model, df)

    monkeypatch.setattr(GBTRegressionModel, "transform", spy_transform)
    return inputs


def forecasts(model, df):
    return predict(model, df).select("predicted_cagr").toArrow()[0].to_numpy()


@pytest.mark.parametrize(
    "width, depth, seed", [(2, 4, 42), (2, 6, -(2**40)), (1, 2, 0)]
)
def test_cell_booster_matches_mllib_with_same_seed(
    crowd, monkeypatch, width, depth, seed
):
    settings = replace(FEW_BINS, max_depth=depth, seed=seed)
    actual = forecasts(fit_trees(crowd, FEATURES[:width], settings), crowd)
    monkeypatch.setattr(boosting, "CellBooster", GBTRegressor)
    expected = forecasts(fit_trees(crowd, FEATURES[:width], settings), crowd)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


def test_holdout_errors_use_lookup_scoring_on_large_input(crowd, walked):
    train_df = crowd.where("snapshot_year < 2002")
    test_df = crowd.where("snapshot_year = 2002")
    model = fit_trees(train_df, settings=FEW_BINS)
    errors = holdout_errors(model, train_df, test_df)
    assert not walked and (errors.train_rows, errors.test_rows) == (100_000, 50_000)
    residuals = forecasts(model, test_df) - test_df.toArrow()["y_cagr"].to_numpy()
    expected = np.sqrt(np.mean(residuals**2)), np.mean(np.abs(residuals))
    np.testing.assert_allclose((errors.rmse, errors.mae), expected, rtol=1e-12)


def test_tuning_aggregates_rows_once_for_all_depths(crowd, walked, monkeypatch):
    aggregate_spy = Mock(wraps=boosting.weighted_cells)
    monkeypatch.setattr(boosting, "weighted_cells", aggregate_spy)
    trials = experiments.tune(split_by_year(crowd), [2, 5], [4], FEW_BINS).collect()
    assert (aggregate_spy.call_count, len(trials), walked) == (1, 2, [])
    train_df, validation_df = (
        split_by_year(crowd).where(f"snapshot_year = {year}") for year in (2000, 2001)
    )
    for trial in trials:
        model = fit_trees(
            train_df, settings=replace(FEW_BINS, max_depth=trial.max_depth)
        )
        standalone_errors = holdout_errors(model, train_df, validation_df)
        expected = (
            50_000,
            50_000,
            standalone_errors.baseline_rmse,
            standalone_errors.rmse,
        )
        np.testing.assert_allclose(trial[2:6], expected, rtol=1e-12)


def test_lookup_scoring_matches_before_and_after_saving(spark, crowd, walked, tmp_path):
    split_df = split_by_year(crowd)
    models_dir = str(tmp_path)
    scored_df = experiments.score_model_round_trip(split_df, models_dir, [5], FEW_BINS)
    assert not walked
    predictions_match = (
        "fitted_cagr = loaded_cagr AND abs(loaded_cagr - predicted_cagr) < 1e-15"
    )
    assert (
        predict(load_fitted(spark, models_dir, 5), scored_df)
        .where(predictions_match)
        .count()
        == 50_000
    )
