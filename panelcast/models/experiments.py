"""Experiments that fit several independent models concurrently."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.boosting import (
    DEFAULT_SETTINGS,
    ERRORS_SCHEMA,
    BoostingSettings,
    baseline_errors,
    fit_depths,
    fit_trees,
    holdout_errors,
    is_bulk,
    predict,
    rmse_by_tree_count,
)
from panelcast.models.split import IS_TEST, IS_TRAIN, label_year, split_by_year
from panelcast.models.store import load_fitted, save_fitted
from panelcast.operators.side_by_side import map_concurrently
from panelcast.prices.snapshots import HORIZONS
from panelcast.sources.scratch import materialize_parquet
from panelcast.sources.summaries import build_summary_table

_TUNING_SCHEMA = (
    "max_depth int, trees int, fit_rows bigint, validation_rows bigint, baseline_rmse double,"
    " validation_rmse double, chosen boolean"
)


def score_model_round_trip(
    split_df: DataFrame,
    model_dir: str,
    horizons: Sequence[int] = HORIZONS,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score test rows with a new model (`fitted_cagr`) and its reloaded copy (`loaded_cagr`)."""
    spark = split_df.sparkSession

    def score_horizon(horizon: int) -> DataFrame:
        horizon_df = split_df.where(F.col("horizon") == horizon)
        model = fit_trees(horizon_df.where(IS_TRAIN), settings=settings)
        if model is None:
            return horizon_df.limit(0).selectExpr(
                "*", "0d AS fitted_cagr", "0d AS loaded_cagr"
            )
        save_fitted(spark, model, model_dir, horizon)
        test_df = horizon_df.where(IS_TEST)
        in_bulk = is_bulk(test_df)
        scored_df = predict(model, test_df, "fitted_cagr", in_bulk)
        return predict(
            load_fitted(spark, model_dir, horizon), scored_df, "loaded_cagr", in_bulk
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, score_horizon, horizons).values()
    )


def compare_feature_sets(
    split_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and evaluate one model per named feature set, for a single horizon."""
    train_df = split_df.where(IS_TRAIN)
    test_df = split_df.where(IS_TEST)

    def evaluate(name: str) -> dict[str, object]:
        errors = holdout_errors(
            fit_trees(train_df, feature_sets[name], settings), train_df, test_df
        )
        return {"feature_set": name, **asdict(errors)}

    records = map_concurrently(split_df.sparkSession, evaluate, feature_sets).values()
    return build_summary_table(
        split_df.sparkSession, records, f"feature_set string, {ERRORS_SCHEMA}"
    )


def walk_forward(
    split_df: DataFrame, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate each test year of one horizon with a model fitted on labels known by that year."""
    # Use Parquet, since each year scans the data several times and usually needs only a few columns.
    split_df = materialize_parquet(split_df, "split")

    def evaluate(year: int) -> dict[str, object]:
        train_df = split_df.where(label_year() <= year)
        test_df = split_df.where(F.col("snapshot_year") == year)
        errors = holdout_errors(
            fit_trees(train_df, settings=settings), train_df, test_df
        )
        return {"test_year": year, **asdict(errors)}

    test_years = sorted(
        split_df.where(IS_TEST).agg(F.collect_set("snapshot_year")).first()[0]
    )
    records = map_concurrently(split_df.sparkSession, evaluate, test_years).values()
    return build_summary_table(
        split_df.sparkSession, records, f"test_year int, {ERRORS_SCHEMA}"
    )


def tune(
    split_df: DataFrame,
    depths: Sequence[int] = (2, 4, 6),
    tree_counts: Sequence[int] = (100, 300),
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Grid-search depth and tree count for one horizon and flag the best combination.

    A smaller ensemble is a prefix of a larger one, so each depth is fitted only once. Ties are
    broken by fewer trees, then lower depth. The latest training years serve as the validation
    set; the test years are never read.
    """
    inner_split_df = split_by_year(split_df.where(IS_TRAIN))
    train_df = inner_split_df.where(IS_TRAIN)
    validation_df = inner_split_df.where(IS_TEST)
    models = fit_depths(
        train_df, depths, settings=replace(settings, trees=max(tree_counts))
    )
    baseline = baseline_errors(train_df, validation_df)

    def evaluate_depth(depth: int) -> list[dict[str, object]]:
        rmse_curve = rmse_by_tree_count(models[depth], validation_df)
        return [
            {
                "max_depth": depth,
                "trees": tree_count,
                "fit_rows": baseline.train_rows,
                "validation_rows": baseline.test_rows,
                "baseline_rmse": baseline.baseline_rmse,
                "validation_rmse": rmse_curve[tree_count - 1],
            }
            for tree_count in tree_counts
        ]

    trials = sum(
        map_concurrently(split_df.sparkSession, evaluate_depth, models).values(), []
    )
    trials.sort(
        key=lambda trial: (trial["validation_rmse"], trial["trees"], trial["max_depth"])
    )
    records = [{**trial, "chosen": rank == 0} for rank, trial in enumerate(trials)]
    return build_summary_table(split_df.sparkSession, records, _TUNING_SCHEMA)
