"""Lookup-table scoring for a fitted model, which is faster than tree traversal on large inputs."""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession

from panelcast.models.leaf_runs import LeafRuns
from panelcast.models.range_model import Forest, map_points

_MAX_TABLE_NUMBERS = 4_000_000
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def build_lookup_prediction(
    spark: SparkSession, gbt_model: GBTRegressionModel, features: Sequence[str]
) -> Column | None:
    """Build the prediction column, or return None for categorical splits or oversized grids."""
    forest = _parse_forest(gbt_model, features)
    runs = forest and LeafRuns.of(forest.blocks, len(features), _MAX_TABLE_NUMBERS)
    if not runs:
        return None
    cell_values = [
        Forest(forest.features, [block]).predict(corners)
        for block, corners in zip(runs.blocks, runs.corners)
    ]
    return map_points(
        spark, partial(runs.grids.add_up, np.concatenate(cell_values)), forest.point()
    )[0]


def _parse_forest(
    gbt_model: GBTRegressionModel, features: Sequence[str]
) -> Forest | None:
    # MLlib's debug string lists each tree in preorder, left child first, at full precision.
    matches = _NODE_PATTERN.findall(gbt_model.toDebugString)
    if len(matches) != gbt_model.totalNumNodes:
        return None
    nodes = iter(matches)
    inf_bounds = np.full(len(features), math.inf)

    def walk(
        lows: np.ndarray, highs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        feature_idx, threshold, value = next(nodes)
        if value:
            yield lows, highs, float(value)
            return
        # MLlib's left branch includes the threshold, but a range's upper bound is exclusive.
        cut = math.nextafter(float(threshold), math.inf)
        split_mask = np.arange(len(features)) == int(feature_idx)
        yield from walk(lows, np.where(split_mask, np.minimum(highs, cut), highs))
        yield from walk(np.where(split_mask, np.maximum(lows, cut), lows), highs)

    leaves = [
        (tree_no, leaf_id, features, lows, highs, weight * value)
        for tree_no, weight in enumerate(gbt_model.treeWeights)
        for leaf_id, (lows, highs, value) in enumerate(walk(-inf_bounds, inf_bounds))
    ]
    columns = ["tree_no", "leaf_id", "features", "lows", "highs", "leaf_value"]
    return Forest.of(pd.DataFrame(leaves, columns=columns))
