"""Diagnostics for a saved model: feature importance and test error by tree count."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.functions.numbers import root_mean_square
from panelcast.models.accuracy import error
from panelcast.models.leaves import MAX_GRID_CELLS, LeafGrid, leaf_grids
from panelcast.models.split import IS_TEST, IS_TRAIN
from panelcast.models.store import GrowthModel
from panelcast.prices.snapshots import FEATURES, LABEL

_PARTIAL_SUMS_SCHEMA = pa.schema(
    {
        "horizon": pa.int32(),
        "tree_no": pa.int32(),
        "rows": pa.int64(),
        "squared": pa.float64(),
        "absolute": pa.float64(),
    }
)


def feature_ablation_importance(split_df: DataFrame, model: GrowthModel) -> DataFrame:
    """Measure how test predictions change when each feature is replaced by its training mean."""
    means_df = split_df.where(IS_TRAIN).groupBy("horizon").avg(*FEATURES)
    horizon_means_df = means_df.toDF("horizon", *[f"mean_{name}" for name in FEATURES])
    ablated_cols = {
        name: F.when(F.col("feature") == name, F.col(f"mean_{name}")).otherwise(
            F.col(name)
        )
        for name in FEATURES
    }
    ablated_df = (
        model.score(split_df.where(IS_TEST))
        .withColumnRenamed("predicted_cagr", "as_is")
        .join(F.broadcast(horizon_means_df), "horizon")
        .withColumn("feature", F.explode(F.lit(list(FEATURES))))
        .withColumns(ablated_cols)
    )
    return (
        model.score(ablated_df)
        .groupBy("horizon", "feature")
        .agg(
            root_mean_square(F.col("as_is") - F.col(LABEL)).alias("rmse"),
            root_mean_square(error()).alias("rmse_without"),
            F.avg(F.abs(F.col("predicted_cagr") - F.col("as_is"))).alias("mean_shift"),
        )
    )


def error_by_tree_count(
    split_df: DataFrame, leaves: DataFrame, max_cells: int = MAX_GRID_CELLS
) -> DataFrame:
    """Compute a leaf table's test RMSE and MAE after each boosting iteration."""
    grids = leaf_grids(leaves, ["horizon", "tree_no"], max_cells)
    partial_sums_df = _errors_from_grids(split_df.where(IS_TEST), grids)
    return partial_sums_df.groupBy("horizon", "tree_no").agg(
        F.sqrt(F.sum("squared") / F.sum("rows")).alias("rmse"),
        (F.sum("absolute") / F.sum("rows")).alias("mae"),
    )


def _errors_from_grids(
    test_df: DataFrame, grids: dict[tuple[int, ...], list[LeafGrid]]
) -> DataFrame:
    """Sum the errors after each tree within each Arrow batch, avoiding an explode and a shuffle."""
    grids_by_horizon: dict[int, dict[int, list[dict[str, np.ndarray]]]] = {}
    for (horizon, tree_no), tree_grids in sorted(grids.items()):
        grids_by_horizon.setdefault(horizon, {})[tree_no] = [
            vars(grid) for grid in tree_grids
        ]
    broadcast_grids = test_df.sparkSession.sparkContext.broadcast(grids_by_horizon)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            horizons, *columns = (column.to_numpy() for column in batch.columns)
            for horizon in broadcast_grids.value.keys() & set(
                np.unique(horizons).tolist()
            ):
                price, momentum, labels = (
                    column[horizons == horizon] for column in columns
                )
                predictions, sums = np.zeros(len(labels)), []
                for tree_no, tree_grids in broadcast_grids.value[horizon].items():
                    for grid in tree_grids:
                        row_idx = np.searchsorted(grid["price_cuts"], price, "right")
                        col_idx = np.searchsorted(
                            grid["momentum_cuts"], momentum, "right"
                        )
                        predictions += grid["sums"][row_idx, col_idx]
                    abs_errors = np.abs(predictions - labels)
                    sums.append(
                        (
                            horizon,
                            tree_no,
                            len(abs_errors),
                            np.square(abs_errors).sum(),
                            abs_errors.sum(),
                        )
                    )
                yield pa.record_batch(list(zip(*sums)), schema=_PARTIAL_SUMS_SCHEMA)

    labelled_df = test_df.select("horizon", *FEATURES, LABEL)
    return labelled_df.mapInArrow(
        compute_partial_sums, from_arrow_schema(_PARTIAL_SUMS_SCHEMA)
    )
