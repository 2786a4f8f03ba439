"""Model persistence: one MLlib directory per horizon, or one leaf table for all horizons."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.models.boosting import feature_order, predict
from panelcast.models.leaves import LEAF_FEATURES, LeafModel
from panelcast.models.range_model import RangeModel
from panelcast.models.tree_ranges import as_price_leaves, as_ranged_leaves, saved_leaves
from panelcast.operators.side_by_side import map_concurrently
from panelcast.prices.snapshots import HORIZONS
from panelcast.sources import files
from panelcast.sources.outputs import read_parquet
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import MODEL_LEAVES, RANGED_LEAVES, Table
from panelcast.sources.versions import resolve_current_path, replacing

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"


class GrowthModel(Protocol):
    """Interface for models that forecast growth for a set of horizons."""

    def features(self, horizon: int) -> list[str]:
        """Return the feature columns for a horizon, in the order the model expects."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_cagr` from each row's `horizon` and features; null features count as 0."""


@dataclass(frozen=True)
class FittedModels:
    """MLlib models keyed by horizon. Scoring drops rows whose horizon has no model."""

    models: dict[int, PipelineModel]

    def features(self, horizon: int) -> list[str]:
        """Return the feature columns that a horizon's model was fitted on."""
        return feature_order(self.models[horizon])

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_cagr` using the model for each row's horizon."""
        scored_dfs = [
            predict(model, df.where(F.col("horizon") == horizon))
            for horizon, model in self.models.items()
        ]
        empty_df = df.limit(0).withColumn("predicted_cagr", F.lit(0.0))
        return reduce(DataFrame.union, scored_dfs, empty_df)


def model_path(model_dir: str, horizon: int) -> str:
    """Return the path of a horizon's MLlib model."""
    return files.join_path(model_dir, f"model_{horizon}y")


def save_fitted(
    spark: SparkSession, model: PipelineModel, model_dir: str, horizon: int
) -> None:
    """Save a horizon's model as its latest version, including feature names and order."""
    with replacing(spark, model_path(model_dir, horizon)) as staging_dir:
        model.save(staging_dir)
        files.write_text(spark, files.join_path(staging_dir, _SUCCESS_MARKER), "")


def load_fitted(spark: SparkSession, model_dir: str, horizon: int) -> PipelineModel:
    """Load a horizon's model from storage, raising if it is missing or partially written."""
    return PipelineModel.load(_resolve_saved_model_dir(spark, model_dir, horizon))


def restate_fitted(
    spark: SparkSession, model_dir: str, horizon: int
) -> tuple[PipelineModel, DataFrame]:
    """Load a horizon's model along with a `RANGED_LEAVES` table built from the same version."""
    version_dir = _resolve_saved_model_dir(spark, model_dir, horizon)
    model = PipelineModel.load(version_dir)
    return model, materialize(
        saved_leaves(spark, version_dir, feature_order(model), horizon)
    )


def load_model(
    spark: SparkSession, path: str, horizons: Sequence[int] = HORIZONS
) -> GrowthModel:
    """Load the given horizons from a directory of fitted models or from a leaf table."""
    if _has_fitted_models(spark, path):
        return FittedModels(
            map_concurrently(spark, partial(load_fitted, spark, path), horizons)
        )
    if _detect_leaf_layout(spark, path) is RANGED_LEAVES:
        return RangeModel(_read_leaves(spark, RANGED_LEAVES, path, horizons))
    return _build_grid_model(
        _read_leaves(spark, MODEL_LEAVES, path, horizons), path, horizons
    )


def load_ranges(
    spark: SparkSession, path: str, horizons: Sequence[int] = HORIZONS
) -> RangeModel:
    """Like `load_model`, but convert any model to leaf ranges so predictions can be explained."""
    return RangeModel(_load_ranged_leaves(spark, path, horizons))


def load_leaves(
    spark: SparkSession, path: str, horizons: Sequence[int] = HORIZONS
) -> LeafModel:
    """Like `load_ranges`, but with grid scoring. Raise on features beyond price and momentum."""
    ranged_df = _load_ranged_leaves(spark, path, horizons)
    extra_features = F.array_except(
        "features", F.lit(list(LEAF_FEATURES.values()))
    ).alias("added")
    if (
        leaf := ranged_df.select("horizon", extra_features)
        .where(F.size("added") > 0)
        .first()
    ):
        raise ValueError(
            f"A grid has no ranges for {leaf.added} of the {leaf.horizon}-year model"
        )
    return _build_grid_model(as_price_leaves(ranged_df), path, horizons)


def _build_grid_model(
    leaves_df: DataFrame, path: str, horizons: Sequence[int]
) -> LeafModel:
    model = LeafModel(leaves_df)
    for horizon in sorted(set(horizons) - model.horizons()):
        logger.warning(
            "%s has no leaves for %d years, so those forecasts are 0", path, horizon
        )
    return model


def _load_ranged_leaves(
    spark: SparkSession, path: str, horizons: Sequence[int]
) -> DataFrame:
    if _has_fitted_models(spark, path):
        converted = map_concurrently(
            spark, partial(restate_fitted, spark, path), horizons
        )
        return reduce(
            DataFrame.union, (leaves_df for _, leaves_df in converted.values())
        )
    layout = _detect_leaf_layout(spark, path)
    leaves_df = _read_leaves(spark, layout, path, horizons)
    return leaves_df if layout is RANGED_LEAVES else as_ranged_leaves(leaves_df)


def _detect_leaf_layout(spark: SparkSession, path: str) -> Table:
    """Detect the layout from the columns. The wrong layout would read all ranges as unbounded."""
    columns = set(read_parquet(spark, path, "the saved model").columns)
    for layout in (RANGED_LEAVES, MODEL_LEAVES):
        if columns.issuperset(StructType.fromDDL(layout.schema).names):
            return layout
    raise ValueError(f"{path} is no table of leaves: its columns are {sorted(columns)}")


def _read_leaves(
    spark: SparkSession, layout: Table, path: str, horizons: Sequence[int]
) -> DataFrame:
    return layout.read(spark, path).where(F.col("horizon").isin(*horizons))


def _has_fitted_models(spark: SparkSession, path: str) -> bool:
    current_path = resolve_current_path(spark, path, "the saved model")
    has_models = files.count_entries(spark, current_path, "model_[0-9]*y") > 0
    return has_models or not files.find_data_file(spark, current_path)


def _resolve_saved_model_dir(spark: SparkSession, model_dir: str, horizon: int) -> str:
    description = f"a saved {horizon}-year model"
    version_dir = resolve_current_path(
        spark, model_path(model_dir, horizon), description
    )
    if not files.exists(spark, files.join_path(version_dir, _SUCCESS_MARKER)):
        raise FileNotFoundError(f"Cannot find {description} at {version_dir}")
    return version_dir
