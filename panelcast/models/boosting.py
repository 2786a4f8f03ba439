"""Gradient-boosted growth models in MLlib format, fitted on the full training set."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import quoted, unquoted
from panelcast.functions.numbers import root_mean_square
from panelcast.models.cell_boosting import CellBooster
from panelcast.models.cells import ROW_HASH, WEIGHT, bin_rows, weighted_cells
from panelcast.models.ensembles import as_mllib_model
from panelcast.models.histograms import boost
from panelcast.models.lookups import build_lookup_prediction
from panelcast.models.settings import BoostingSettings
from panelcast.operators.side_by_side import map_concurrently
from panelcast.prices.snapshots import FEATURES, LABEL
from panelcast.sources.scratch import materialize

PREDICTION = "predicted_cagr"

# Boosting runs one job per tree level, so tasks need enough rows to amortize scheduling overhead.
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 1_000_000
_MIN_BINNED_ROWS_PER_TASK = 50_000
_MIN_BULK_ROWS = 50_000

DEFAULT_SETTINGS = BoostingSettings()


def fit_trees(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> PipelineModel | None:
    """Fit a `y_cagr` model on the given features, or return None if `train` is empty.

    The model takes the raw feature columns, records their order and adds `predicted_cagr`.
    Training is deterministic regardless of input partitioning.

    If the row count exceeds `settings.bins` squared, the features are binned first. With up to two
    features, rows are aggregated by `weighted_cells`, so tree fitting time does not grow with the
    row count. Every row contributes and has the same sampling probability, but rows aggregated
    into one point are sampled together. With more features there are too many cells, so the trees
    are trained by `boost` instead.
    """
    return fit_depths(train, [settings.max_depth], features, settings).get(
        settings.max_depth
    )


def fit_depths(
    train: DataFrame,
    depths: Sequence[int],
    features: Sequence[str] = FEATURES,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> dict[int, PipelineModel]:
    """Fit one model per depth concurrently, sharing any cell aggregation. See `fit_trees`."""
    spark, row_count = train.sparkSession, train.count()
    if not row_count:
        return {}
    input_cols = [name if name.isidentifier() else quoted(name) for name in features]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="_features", handleInvalid="keep"
    )

    def fit_all(
        fit: Callable[[BoostingSettings], GBTRegressionModel],
    ) -> dict[int, PipelineModel]:
        models = map_concurrently(
            spark, lambda depth: fit(replace(settings, max_depth=depth)), depths
        )
        return {
            depth: PipelineModel([assembler, gbt_model])
            for depth, gbt_model in models.items()
        }

    use_binning = row_count > settings.bins**2
    if use_binning and len(features) > 2:
        return fit_all(partial(_fit_binned, train, features, row_count))
    if use_binning:
        train = materialize(weighted_cells(train, features, settings.bins))
        row_count = train.count()
    target_cols = [LABEL, WEIGHT] if use_binning else [LABEL]
    # Sampling is positional, so partitioning and sort order must depend only on the row values.
    partitioned_df = train.repartition(
        _task_count(row_count), *map(quoted, train.columns)
    )
    sorted_df = partitioned_df.select(*input_cols, *target_cols).sortWithinPartitions(
        *input_cols, *target_cols
    )
    vectors_df = materialize(
        assembler.transform(sorted_df).select("_features", *target_cols)
    )

    def fit_vectors(depth_settings: BoostingSettings) -> GBTRegressionModel:
        booster = _build_gbt_regressor(
            len(features), depth_settings, CellBooster if use_binning else GBTRegressor
        )
        if use_binning:
            # MLlib samples `maxBins` squared points to find splits and must see every binned value.
            booster.setWeightCol(WEIGHT).setMaxBins(
                max(depth_settings.bins, math.isqrt(row_count) + 1)
            )
        return booster.fit(vectors_df)

    return fit_all(fit_vectors)


def predict(
    model: PipelineModel, rows: DataFrame, name: str = PREDICTION, in_bulk: bool = False
) -> DataFrame:
    """Add the prediction as column `name`. Null features score as 0 but stay null in the output.

    `in_bulk` precomputes a lookup table from the trees, which is faster for full matrices. It sums
    the same leaves in a different order, so results may differ by floating-point rounding.
    """
    if in_bulk:
        prediction = build_lookup_prediction(
            rows.sparkSession, model.stages[1], feature_order(model)
        )
        if prediction is not None:
            return rows.select("*", prediction.alias(name))
    features = list(map(quoted, feature_order(model)))
    filled_df = rows.select(F.struct("*").alias("_row"), *features).fillna(
        0.0, features
    )
    return model.transform(filled_df).select("_row.*", F.col(PREDICTION).alias(name))


def is_bulk(rows: DataFrame) -> bool:
    """Return whether there are enough rows for `predict` to be faster with `in_bulk`."""
    return rows.count() >= _MIN_BULK_ROWS


def feature_order(model: PipelineModel) -> list[str]:
    """Return the feature columns of a fitted or loaded model, in the order it expects."""
    return list(map(unquoted, model.stages[0].getInputCols()))


def rmse_by_tree_count(model: PipelineModel, rows: DataFrame) -> list[float]:
    """Compute the RMSE on labelled rows after each boosting iteration, in a single pass."""
    assembler, gbt_model = model.stages
    vectors_df = assembler.transform(rows).withColumn(WEIGHT, F.lit(1))
    return [
        math.sqrt(mse) for mse in gbt_model.evaluateEachIteration(vectors_df, "squared")
    ]


@dataclass(frozen=True)
class HoldoutErrors:
    """Test error metrics for a model and for a baseline that always predicts the training mean."""

    train_rows: int
    test_rows: int
    baseline_rmse: float | None = None
    rmse: float | None = None
    mae: float | None = None


ERRORS_SCHEMA = (
    "train_rows bigint, test_rows bigint, baseline_rmse double, rmse double, mae double"
)


def holdout_errors(
    model: PipelineModel | None, train: DataFrame, test: DataFrame
) -> HoldoutErrors:
    """Compute row counts and error metrics. The metrics are None without a model or test rows."""
    train_rows, train_mean = train.agg(F.count("*"), F.avg(LABEL)).first()
    if model is None:
        return HoldoutErrors(train_rows, test.count())
    error = F.col(PREDICTION) - F.col(LABEL)
    metrics_df = predict(model, test, in_bulk=is_bulk(test)).agg(
        F.count("*"),
        root_mean_square(F.col(LABEL) - train_mean),
        root_mean_square(error),
        F.avg(F.abs(error)),
    )
    return HoldoutErrors(train_rows, *metrics_df.first())


def baseline_errors(train: DataFrame, test: DataFrame) -> HoldoutErrors:
    """Compute the model-independent part of `holdout_errors`: row counts and baseline RMSE."""
    train_rows, train_mean = train.agg(F.count("*"), F.avg(LABEL)).first()
    metrics_df = test.agg(F.count("*"), root_mean_square(F.col(LABEL) - train_mean))
    return HoldoutErrors(train_rows, *metrics_df.first())


def _build_gbt_regressor(
    feature_count: int,
    settings: BoostingSettings,
    kind: type[GBTRegressor] = GBTRegressor,
) -> GBTRegressor:
    return kind(
        featuresCol="_features",
        labelCol=LABEL,
        predictionCol=PREDICTION,
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.bins,
        # MLlib fits each tree to twice the residual, which would double the learning rate.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.row_share,
        # Pass a count: with few features, MLlib would round a fraction up to all of them.
        featureSubsetStrategy=str(settings.features_per_split(feature_count)),
        seed=settings.seed,
    )


def _fit_binned(
    train: DataFrame, features: Sequence[str], rows: int, settings: BoostingSettings
) -> GBTRegressionModel:
    binned = bin_rows(train, features, settings.bins, rows)
    partitioned_df = binned.rows.repartition(
        _task_count(rows, _MIN_BINNED_ROWS_PER_TASK), ROW_HASH
    )
    sorted_df = partitioned_df.select(LABEL, *binned.places).sortWithinPartitions(
        LABEL, *binned.places
    )
    trees = boost(sorted_df, settings)
    booster = _build_gbt_regressor(len(features), settings)
    return as_mllib_model(train.sparkSession, trees, binned.thresholds(), booster)


def _task_count(rows: int, min_rows: int = _MIN_ROWS_PER_TASK) -> int:
    """Scale the task count with sqrt(rows), then linearly once tasks reach `_MAX_ROWS_PER_TASK`."""
    return math.ceil(max(math.sqrt(rows / min_rows), rows / _MAX_ROWS_PER_TASK))
