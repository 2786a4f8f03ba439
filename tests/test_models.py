"""Tests for splitting, training, saving and scoring. Most use few trees to run in seconds."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from panelcast.models import experiments, queries
from panelcast.models.boosting import (
    BoostingSettings,
    fit_trees,
    holdout_errors,
    predict,
)
from panelcast.models.inspection import error_by_tree_count
from panelcast.models.leaves import LeafModel
from panelcast.models.split import IS_TEST, IS_TRAIN, split_by_year
from panelcast.plans.ranking_run import run_ranking
from panelcast.plans.shared import load_matrices, load_scored_split, load_split
from panelcast.sources.outputs import read_parquet
from panelcast.sources.tables import HOME_VALUES, MODEL_LEAVES
from tests.awkward_tables import write_tables
from tests.builders import make_df
from tests.comparison import assert_same_table, run_reference_sql, collect_sorted

MATRIX_SCHEMA = (
    "horizon int, city_norm string, snapshot_year int, price_level double,"
    " price_momentum_3y double, y_cagr double"
)
# With so few trees, the model can only learn if every split considers every feature.
FEW_TREES = BoostingSettings(trees=4, feature_share=1.0)


@pytest.fixture(scope="module")
def planted(spark):
    """Ten years of data for synthetic cities. Growth tracks momentum only at low prices."""
    rng, rows = random.Random(4), []
    for i in range(1500):
        price = rng.uniform(1e5, 5e5)
        momentum = rng.uniform(-0.1, 0.1)
        growth = (momentum if price < 3e5 else 0.05) + rng.gauss(0, 0.005)
        rows.append((5, f"CITY {i // 10}", 2000 + i % 10, price, momentum, growth))
    return make_df(spark, MATRIX_SCHEMA, rows)


def test_split_computes_training_year_count_in_double_precision(spark):
    years_by_horizon = {1: 1, 2: 2, 3: 10, 4: 13, 5: 90}
    rows = [
        (horizon, "A", 1900 + 2 * year, 1.0, 0.0, 0.0)
        for horizon, year_count in years_by_horizon.items()
        for year in range(year_count)
    ]
    split_df = split_by_year(
        make_df(spark, MATRIX_SCHEMA, [*rows, (1, "B", 1800, 1.0, None, 0.0)])
    )
    training_years_df = split_df.groupBy("horizon").agg(F.count_if(F.expr(IS_TRAIN)))
    assert collect_sorted(training_years_df) == [
        (1, 0),
        (2, 1),
        (3, 7),
        (4, 9),
        (5, 62),
    ]


def test_splitting_model_into_blocks_preserves_predictions(spark, sample_dir):
    leaves_df = MODEL_LEAVES.load(spark, sample_dir)
    df = load_matrices(spark, sample_dir)
    df = df.where("snapshot_year IN (2002, 2012)")
    blockwise_df = LeafModel(leaves_df, max_cells=4000).score(df)
    assert_same_table(blockwise_df.toArrow(), LeafModel(leaves_df).score(df).toArrow())


def test_model_with_thousands_of_thresholds_matches_brute_force(spark, capsys):
    rng = np.random.default_rng(3)
    bounds = np.sort(rng.random((1200, 2, 2)), axis=2)
    values = rng.normal(size=1200)
    leaves = enumerate(np.c_[bounds.reshape(-1, 4), values].tolist())
    leaves_df = make_df(
        spark, MODEL_LEAVES.schema, [(i, 5, i // 16, *leaf) for i, leaf in leaves]
    )
    points = np.r_[rng.random((200, 2)), bounds[:50, :, 0], bounds[:50, :, 1]]
    schema = "no int, horizon int, price_level double, price_momentum_3y double"
    df = make_df(
        spark, schema, [(i, 5, *point) for i, point in enumerate(points.tolist())]
    )

    scored_df = LeafModel(leaves_df).score(df)
    in_leaf = (
        (bounds[..., 0] <= points[:, None]) & (points[:, None] < bounds[..., 1])
    ).all(axis=2)
    np.testing.assert_allclose(
        [row[-1] for row in collect_sorted(scored_df)], in_leaf @ values, atol=1e-12
    )
    scored_df.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and all(
        "BroadcastHashJoin" in line and "_row" in line for line in joins
    )


def test_splitting_trees_into_blocks_preserves_error_curve(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    split_df = load_split(spark, data_dir)
    leaves_df = MODEL_LEAVES.load(spark, data_dir)
    curve_df = error_by_tree_count(split_df, leaves_df, max_cells=0)
    assert_same_table(
        curve_df.toArrow(), run_reference_sql("boosting_error_curve", data_dir)
    )


@pytest.mark.parametrize("max_cells", [0, 100])
def test_leaf_includes_lower_bound_and_excludes_upper_bound(spark, max_cells):
    leaves = [
        (1, 5, 0, 10.0, 20.0, None, None, 1.0),
        (2, 5, 1, None, None, 0.0, None, 0.25),
    ]
    points = [(5, 10.0, -1.0), (5, 20.0, -0.0), (5, 15.0, None), (10, 15.0, 1.0)]
    df = make_df(
        spark, "horizon int, price_level double, price_momentum_3y double", points
    )
    scored_df = LeafModel(make_df(spark, MODEL_LEAVES.schema, leaves), max_cells).score(
        df
    )
    assert [row[-1] for row in collect_sorted(scored_df)] == [1.0, 1.25, 0.25, 0.0]


def test_model_learns_synthetic_signal_regardless_of_partitioning(planted):
    split_df = split_by_year(planted)
    train_df = split_df.where(IS_TRAIN)
    test_df = split_df.where(IS_TEST)
    model = fit_trees(train_df, settings=FEW_TREES)
    errors = holdout_errors(model, train_df, test_df)
    assert (errors.train_rows, errors.test_rows) == (1050, 450)
    assert errors.mae <= errors.rmse < 0.4 * errors.baseline_rmse
    refitted_model = fit_trees(train_df.repartition(7), settings=FEW_TREES)
    assert collect_sorted(predict(refitted_model, test_df)) == collect_sorted(
        predict(model, test_df)
    )


def test_estimator_receives_all_rows_in_multiple_partitions_and_samples_features(
    spark, monkeypatch
):
    captured = {}

    def fake_fit(estimator, df):
        captured.update(
            {param.name: value for param, value in estimator.extractParamMap().items()}
        )
        captured.update(rows=df.distinct().count(), tasks=df.rdd.getNumPartitions())

    monkeypatch.setattr(GBTRegressor, "fit", fake_fit)
    columns = (
        "double(id) AS price_level",
        "id % 7 / 7 AS price_momentum_3y",
        "0d AS y_cagr",
    )
    fit_trees(spark.range(50_000).selectExpr(*columns))
    assert (captured["rows"], captured["maxBins"], captured["maxIter"]) == (
        50_000,
        256,
        300,
    )
    assert (captured["subsamplingRate"], captured["featureSubsetStrategy"]) == (
        0.8,
        "1",
    )
    assert captured["tasks"] > 1


def test_residual_correction_is_scaled_by_learning_rate(spark):
    # The first stump can only split on price, leaving the 0.01 momentum residual to the second.
    rows = [
        (5, "A", 2000, price, momentum, price + momentum)
        for price in (1, 2)
        for momentum in (-0.01, 0.01)
    ]
    train_df = make_df(spark, MATRIX_SCHEMA, rows)
    model = fit_trees(
        train_df, settings=replace(FEW_TREES, trees=2, max_depth=1, row_share=1.0)
    )
    for *_, price, momentum, _, predicted in collect_sorted(predict(model, train_df)):
        assert predicted == pytest.approx(price + 0.05 * momentum, abs=1e-9)


def test_fits_single_row_with_subnormal_feature_value(spark):
    train_df = make_df(spark, MATRIX_SCHEMA, [(5, "A", 2000, 5e-324, 0.0, 0.25)])
    test_df = make_df(spark, MATRIX_SCHEMA, [(5, "B", 2001, -999.0, None, None)])
    # Subsampling could drop the only row from the first tree, which sets the initial prediction.
    model = fit_trees(train_df, settings=replace(FEW_TREES, row_share=1.0))
    assert collect_sorted(predict(model, test_df)) == [
        (5, "B", 2001, -999.0, None, None, 0.25)
    ]


def test_round_trip_preserves_predictions_and_test_labels_do_not_leak(
    planted, tmp_path
):
    def score(df):
        split_df = split_by_year(df)
        scored_df = experiments.score_model_round_trip(
            split_df, str(tmp_path), settings=FEW_TREES
        )
        return collect_sorted(
            scored_df, "city_norm", "snapshot_year", "fitted_cagr", "loaded_cagr"
        )

    predictions = score(planted)
    assert len(predictions) == 450 and all(row[2] == row[3] for row in predictions)
    altered_test_labels = F.expr("if(snapshot_year > 2006, 9, y_cagr)")
    assert score(planted.withColumn("y_cagr", altered_test_labels)) == predictions


def test_feature_set_with_predictive_feature_has_lower_rmse(planted):
    feature_sets = {
        "price": ["price_level"],
        "both": ["price_level", "price_momentum_3y"],
    }
    comparison_df = experiments.compare_feature_sets(
        split_by_year(planted), feature_sets, FEW_TREES
    )
    rmse = dict(collect_sorted(comparison_df, "feature_set", "rmse"))
    assert rmse["both"] < 0.5 * rmse["price"]


def test_walk_forward_trains_only_on_known_outcomes(planted):
    split_df = split_by_year(planted.where("snapshot_year >= 2003"))
    folds = collect_sorted(experiments.walk_forward(split_df, FEW_TREES))
    assert [row[:3] for row in folds] == [
        (2007, 0, 150),
        (2008, 150, 150),
        (2009, 300, 150),
    ]
    assert folds[0][3:] == (None, None, None)
    assert all(mae <= rmse < baseline for *_, baseline, rmse, mae in folds[1:])


def test_tuning_metrics_for_truncated_ensemble_match_standalone_fit(planted):
    split_df = split_by_year(planted)
    trials = experiments.tune(split_df, depths=(1, 4), tree_counts=(2, 4)).collect()
    best = min(trials, key=lambda trial: trial.validation_rmse)
    assert [trial for trial in trials if trial.chosen] == [best] and best.max_depth == 4

    train_df = split_df.where("snapshot_year < 2004")
    validation_df = split_df.where("snapshot_year BETWEEN 2004 AND 2006")
    standalone_errors = holdout_errors(
        fit_trees(train_df, settings=BoostingSettings(trees=2)), train_df, validation_df
    )
    two_tree_trial = next(
        trial for trial in trials if (trial.max_depth, trial.trees) == (4, 2)
    )
    assert (two_tree_trial.fit_rows, two_tree_trial.validation_rmse) == (
        600,
        pytest.approx(standalone_errors.rmse),
    )


def test_bootstrap_is_reproducible_and_matches_analytic_standard_error(
    spark, sample_dir
):
    actual = collect_sorted(queries.holdout_error_bootstrap(spark, sample_dir))
    holdout = load_scored_split(spark, sample_dir).where(IS_TEST).toPandas()
    holdout["miss"] = (holdout.predicted_cagr - holdout.y_cagr).abs()
    for horizon, city_count, mae, std_error in actual:
        rows = holdout[holdout.horizon == horizon]
        city_deviations = (rows.miss - rows.miss.mean()).groupby(rows.city_norm).sum()
        assert (city_count, mae) == (
            len(city_deviations),
            pytest.approx(rows.miss.mean()),
        )
        assert std_error == pytest.approx(
            math.hypot(*city_deviations) / len(rows), rel=0.25
        )
    np.testing.assert_allclose(
        collect_sorted(queries.holdout_error_bootstrap(spark, sample_dir)), actual
    )


def test_default_run_beats_mean_baseline_and_differentiates_cities(
    spark, large_sample_dir, tmp_path
):
    ranking = run_ranking(
        spark, HOME_VALUES.path(large_sample_dir), str(tmp_path)
    ).toPandas()
    errors = read_parquet(spark, str(tmp_path / "errors")).collect()
    assert [row.status for row in errors] == ["ok", "ok"]
    assert all(row.mae <= row.rmse < 0.85 * row.baseline_rmse for row in errors)
    for _, cities in ranking.groupby("horizon"):
        is_top_half = cities.rank_no <= len(cities) / 2
        assert cities.y_cagr[is_top_half].mean() > cities.y_cagr[~is_top_half].mean()
    assert (
        ranking.query("horizon == 5 and rank_no <= 50").predicted_cagr.nunique() >= 25
    )


@pytest.mark.full_size
def test_loaded_models_match_fitted_models_and_beat_mean_baseline(
    spark, large_sample_dir
):
    predictions = queries.model_round_trip(spark, large_sample_dir).toPandas()
    train_df = load_split(spark, large_sample_dir).where(IS_TRAIN)
    assert (predictions.fitted_cagr == predictions.loaded_cagr).all()
    for horizon, mean in collect_sorted(train_df.groupBy("horizon").avg("y_cagr")):
        rows = predictions[predictions.horizon == horizon]
        assert math.hypot(*rows.loaded_cagr - rows.y_cagr) < 0.85 * math.hypot(
            *mean - rows.y_cagr
        )


@pytest.mark.full_size
def test_walk_forward_beats_mean_baseline_on_average(spark, large_sample_dir):
    folds_df = queries.walk_forward_validation(spark, large_sample_dir).where(
        "train_rows >= 10000"
    )
    assert folds_df.agg(F.avg(F.col("rmse") / F.col("baseline_rmse"))).first()[0] < 0.9


@pytest.mark.full_size
def test_tuned_model_beats_mean_baseline(spark, large_sample_dir):
    (chosen,) = (
        queries.tune_growth_model(spark, large_sample_dir).where("chosen").collect()
    )
    assert chosen.validation_rmse < chosen.baseline_rmse
