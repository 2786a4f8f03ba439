"""Tests for training on pre-aggregated rows, used when rows outnumber feature-bin cells.

A low bin count lets small tables exercise this code path.
"""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from panelcast.models import experiments
from panelcast.models.boosting import (
    BoostingSettings,
    fit_trees,
    holdout_errors,
    predict,
)
from panelcast.models.split import split_by_year
from panelcast.plans.ranking_run import run_ranking
from panelcast.prices.eligibility import EligibilityRules
from panelcast.prices.snapshots import FEATURES
from panelcast.sources.tables import MODEL_LEAVES
from tests.builders import city, save, make_wide_table
from tests.comparison import collect_sorted

FEW_BINS = BoostingSettings(trees=3, feature_share=1.0, bins=16)
# One training point per cell, plus extra points from splitting heavily populated cells.
MAX_POINTS = 16 * 16 + 10_000


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate ten years of data for 6,000 synthetic cities; growth tracks momentum only at low prices."""
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "5 AS horizon",
        "concat('CITY ', id div 10) AS city_norm",
        "int(2000 + id % 10) AS snapshot_year",
        "1e5 + 4e5 * rand(10) AS price_level",
        "0.2 * rand(20) - 0.1 AS price_momentum_3y",
    )
    growth_expr = "if(price_level < 3e5, price_momentum_3y, 0.05) + 0.005 * randn(30)"
    return df.withColumn("y_cagr", F.expr(growth_expr)).localCheckpoint()


@pytest.fixture
def fits(monkeypatch):
    """Record the training point count and total weight (source row count) of each fit."""
    recorded, original_fit = [], GBTRegressor.fit

    def fit_spy(estimator, train_df):
        weight = estimator.getWeightCol() if estimator.isSet("weightCol") else F.lit(1)
        recorded.append(train_df.agg(F.count("*"), F.sum(weight)).first())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    return recorded


def assert_merged(fits, row_counts):
    assert sorted(num_rows for _, num_rows in fits) == row_counts
    assert all(num_points <= MAX_POINTS for num_points, _ in fits)


@pytest.mark.parametrize(
    "name, value", [("y_cagr", None), ("price_level", float("inf"))]
)
def test_rejects_null_or_non_finite_training_values(crowd, name, value):
    invalid_col = F.when(F.col("city_norm") == "CITY 1", F.lit(value)).otherwise(
        F.col(name)
    )
    with pytest.raises(Exception, match=f"needs a finite {name}"):
        fit_trees(crowd.withColumn(name, invalid_col), settings=FEW_BINS)


def test_walk_forward_aggregates_training_rows_for_each_year(crowd, fits):
    yearly_metrics = collect_sorted(
        experiments.walk_forward(split_by_year(crowd), FEW_BINS)
    )
    assert_merged(fits, [18_000, 24_000, 30_000])
    assert [row[:3] for row in yearly_metrics] == [
        (2004 + n, n * 6_000, 6_000) for n in (3, 4, 5)
    ]
    assert all(
        mae <= rmse < 0.4 * baseline for *_, baseline, rmse, mae in yearly_metrics
    )


def test_model_trained_on_aggregated_rows_ranks_every_city(spark, fits, tmp_path):
    years = range(2008, 2021)
    cities = [
        city(
            f"City {i}",
            {f"{year}-12": 1e5 * (1 + i / 1e5) ** (year - 2008) for year in years},
        )
        for i in range(4_000)
    ]
    prices = save(make_wide_table(cities, years), tmp_path / "prices.parquet")
    rules = EligibilityRules(min_months=len(years))
    ranking = run_ranking(
        spark, prices, str(tmp_path / "work"), 2015, [5], rules, FEW_BINS
    )
    assert_merged(fits, [12_000])
    assert ranking.count() == 4_000 and ranking.corr("rank_no", "y_cagr") < -0.9


def test_tuning_aggregates_training_rows_and_weights_validation_rows_equally(
    crowd, fits
):
    split_df = split_by_year(crowd)
    (trial,) = experiments.tune(split_df, [4], [3], FEW_BINS).collect()
    assert_merged(fits, [24_000])
    train_df = split_df.where("snapshot_year < 2004")
    validation_df = split_df.where("snapshot_year BETWEEN 2004 AND 2006")
    expected = holdout_errors(
        fit_trees(train_df, settings=FEW_BINS), train_df, validation_df
    )
    assert (trial.validation_rows, trial.validation_rmse) == (
        18_000,
        pytest.approx(expected.rmse),
    )


def test_model_trained_on_aggregated_rows_scores_raw_rows_identically_after_reload(
    crowd, fits, tmp_path
):
    split_df = split_by_year(crowd)
    scored_df = experiments.score_model_round_trip(
        split_df, str(tmp_path), [5], FEW_BINS
    )
    assert_merged(fits, [42_000])
    assert scored_df.where("fitted_cagr = loaded_cagr").count() == 18_000
