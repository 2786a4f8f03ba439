"""Tests for histogram-based training, used for large datasets with more than two features.

A low bin count lets small tables trigger this code path.
"""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from panelcast.models import experiments
from panelcast.models.boosting import BoostingSettings, fit_trees, predict
from panelcast.models.split import split_by_year
from tests.comparison import collect_sorted

FEATURES = ["price_level", "price_momentum_3y", "edu_index", "pupils.all"]
ROW_COUNT = 60_000
FEW_BINS = BoostingSettings(trees=5, bins=40)
UNSAMPLED = replace(FEW_BINS, row_share=1.0, feature_share=1.0)


@pytest.fixture(scope="module")
def crowd(spark):
    """Ten years of data for 6,000 synthetic cities whose growth depends on all four features."""
    df = spark.range(0, ROW_COUNT, numPartitions=2).selectExpr(
        "5 AS horizon",
        "concat('CITY ', id div 10) AS city_norm",
        "int(2000 + id % 10) AS snapshot_year",
        "1e5 + 4e5 * rand(10) AS price_level",
        "0.2 * rand(20) - 0.1 AS price_momentum_3y",
        "100 * rand(30) AS edu_index",
        "double(100 * (id % 7)) AS `pupils.all`",
    )
    growth_expr = (
        "if(price_level < 3e5, price_momentum_3y, 0.05) + edu_index / 400 + `pupils.all` / 1e4"
        " + 0.005 * randn(40)"
    )
    return df.withColumn("y_cagr", F.expr(growth_expr)).localCheckpoint()


@pytest.fixture
def mllib_inputs(monkeypatch):
    """Record the input row count of each GBTRegressor.fit call."""
    row_counts, original_fit = [], GBTRegressor.fit

    def spy_fit(estimator, df):
        row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    return row_counts


def forecasts(model, df):
    return predict(model, df).select("predicted_cagr").toArrow()[0].to_numpy()


def test_model_depends_on_seed_but_not_on_partitioning(crowd):
    settings = replace(FEW_BINS, trees=2)
    baseline = forecasts(fit_trees(crowd, FEATURES, settings), crowd)
    assert (
        forecasts(fit_trees(crowd.repartition(7), FEATURES, settings), crowd)
        == baseline
    ).all()
    assert (
        forecasts(fit_trees(crowd, FEATURES, replace(settings, seed=-1)), crowd)
        != baseline
    ).any()


def test_predicts_label_mean_when_features_are_constant(spark):
    df = spark.range(2_000).selectExpr(
        "1d AS a", "2d AS b", "3d AS c", "id % 2 / 2 AS y_cagr"
    )
    model = fit_trees(df, ["a", "b", "c"], UNSAMPLED)
    assert collect_sorted(predict(model, df).select("predicted_cagr").distinct()) == [
        (0.25,)
    ]


def test_feature_set_comparison_trains_on_aggregated_rows(crowd, mllib_inputs):
    feature_sets = {"price": FEATURES[:2], "price_education": FEATURES[:3]}
    comparison_df = experiments.compare_feature_sets(
        split_by_year(crowd), feature_sets, UNSAMPLED
    )
    assert len(mllib_inputs) == 1 and mllib_inputs[0] <= 40 * 40 + 10_000
    assert (
        collect_sorted(comparison_df, "train_rows", "test_rows")
        == [(42_000, 18_000)] * 2
    )
    rmse = dict(collect_sorted(comparison_df, "feature_set", "rmse"))
    assert rmse["price_education"] < 0.6 * rmse["price"]
