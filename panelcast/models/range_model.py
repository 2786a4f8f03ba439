"""Scoring with a leaf table over an arbitrary set of features.

A full lookup grid would grow exponentially with the number of features. A leaf only constrains the
few features on its decision path, so rows are checked against just those ranges, in batches. The
leaves are broadcast, since their number depends on tree count and depth rather than on data size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.names import quoted
from panelcast.sources.code import ship_package

# Number of (row, leaf) pairs evaluated per batch; small enough to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LeafBlock:
    """Leaves that constrain the same number of features, with one array row per leaf."""

    feature_nos: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, key: slice) -> Self:
        arrays = self.feature_nos, self.lows, self.highs, self.values
        return type(self)(*(array[key] for array in arrays))

    @property
    def width(self) -> int:
        """The number of features that each leaf constrains."""
        return self.feature_nos.shape[1]

    def patterns(self, points: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield a slice for each batch of points and its bitmasks, shaped (points, leaves).

        Bit i is set if the leaf's i-th range contains the point.
        """
        batch_size = max(1, _PAIRS_PER_BATCH // len(self))
        for start in range(0, len(points), batch_size):
            batch = slice(start, start + batch_size)
            bitmasks = np.zeros((len(points[batch]), len(self)), np.int32)
            for bit in range(self.width):
                values = points[batch].take(self.feature_nos[:, bit], axis=1)
                in_range = (self.lows[:, bit] <= values) & (values < self.highs[:, bit])
                bitmasks |= in_range * np.int32(1 << bit)
            yield batch, bitmasks


@dataclass(frozen=True)
class Forest:
    """The leaves of one horizon, and the feature names that their feature indices refer to."""

    features: list[str]
    blocks: list[LeafBlock]

    @classmethod
    def of(cls, leaves: pd.DataFrame) -> Self:
        """Build a forest with a fixed leaf order, so identical inputs give identical sums."""
        leaves = leaves.sort_values(["tree_no", "leaf_id"])
        features, *conflicts = sorted(set(map(tuple, leaves["features"])))
        if conflicts:
            raise ValueError(
                f"Leaves of one horizon list both {features} and {conflicts[0]}"
            )
        lows = np.fmax(np.stack(leaves["lows"]), -math.inf)
        highs = np.fmin(np.stack(leaves["highs"]), math.inf)
        is_bounded = (lows > -math.inf) | (highs < math.inf)
        widths = is_bounded.sum(axis=1)
        values = leaves["leaf_value"].to_numpy()

        def build_block(width: int) -> LeafBlock:
            leaf_indices = np.flatnonzero(widths == width)
            feature_indices = np.nonzero(is_bounded[leaf_indices])[1].reshape(
                len(leaf_indices), width
            )
            indexer = leaf_indices[:, None], feature_indices
            return LeafBlock(
                feature_indices, lows[indexer], highs[indexer], values[leaf_indices]
            )

        return cls(list(features), [build_block(width) for width in np.unique(widths)])

    def point(self) -> Column:
        """Return the features as a single `array<double>` column."""
        return F.array(*(F.col(quoted(name)).cast("double") for name in self.features))

    def predict(self, points: np.ndarray) -> np.ndarray:
        """Return a column vector with the sum of the matching leaf values for each point."""
        sums = np.zeros((len(points), 1))
        for block in self.blocks:
            for batch, bitmasks in block.patterns(points):
                sums[batch, 0] += (
                    (bitmasks == (1 << block.width) - 1) * block.values
                ).sum(axis=1)
        return sums


class RangeModel:
    """Scores rows using `RANGED_LEAVES` without a shuffle. Drops rows with unknown horizons."""

    def __init__(self, leaves: DataFrame) -> None:
        self.leaves = leaves
        by_horizon = leaves.toArrow().to_pandas().groupby("horizon")
        self.forests = {int(horizon): Forest.of(group) for horizon, group in by_horizon}

    def features(self, horizon: int) -> list[str]:
        """Return a horizon's feature columns. Raises ValueError if the horizon has no leaves."""
        if horizon not in self.forests:
            raise ValueError(f"The model has no leaves for {horizon} years")
        return self.forests[horizon].features

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_cagr` from each row's horizon and features. Null features score as 0."""
        scored_dfs = [
            df.where(F.col("horizon") == horizon).withColumn(
                "predicted_cagr",
                map_points(df.sparkSession, forest.predict, forest.point())[0],
            )
            for horizon, forest in self.forests.items()
        ]
        empty_df = df.limit(0).withColumn("predicted_cagr", F.lit(0.0))
        return reduce(DataFrame.union, scored_dfs, empty_df)


def point_matrix(points: pa.ListArray) -> np.ndarray:
    """Convert feature arrays to a finite matrix. Null and NaN become 0, as in tree scoring."""
    values = points.flatten().to_numpy(zero_copy_only=False)
    return np.nan_to_num(values).reshape(
        len(points), len(values) // max(len(points), 1)
    )


def map_points(
    spark: SparkSession, func: Callable[[np.ndarray], np.ndarray], features_col: Column
) -> Column:
    """Apply `func` to feature arrays. Returning a column expression preserves filter pushdown."""
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf("array<double>")
    def apply_to_batch(points: pa.Array) -> pa.Array:
        results = broadcast_func.value(point_matrix(points))
        offsets = np.arange(len(results) + 1, dtype=np.int32) * results.shape[1]
        return pa.ListArray.from_arrays(offsets, results.ravel())

    return apply_to_batch(features_col)
