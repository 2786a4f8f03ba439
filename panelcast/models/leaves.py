"""Scoring with a tree model that is stored as a table of leaves.

A prediction is the sum of the leaves whose ranges contain the row's price level and momentum. The
leaf bounds divide that plane into cells with a constant prediction, so sums are precomputed per
cell, and a row is scored with two binary searches and a lookup instead of hundreds of trees.

The cell count is quadratic in the number of bounds. Leaves are therefore grouped into blocks, each
with a size-limited grid, and a row's prediction is accumulated across blocks.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.split import per_horizon
from panelcast.sources.scratch import materialize

# Maps the prefix of each pair of range columns in the leaf table to its feature column.
LEAF_FEATURES = {"price": "price_level", "momentum": "price_momentum_3y"}
MAX_GRID_CELLS = 250_000
_GRIDS_PER_PASS = 16


@dataclass(frozen=True)
class LeafGrid:
    """Summed leaf values per cell. A value's bin index is the number of cuts at or below it."""

    price_cuts: np.ndarray
    momentum_cuts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, leaves: pd.DataFrame) -> Self:
        """Build the grid, summing in a fixed order so cells with the same leaves match exactly."""
        price_cuts = feature_cuts(leaves, "price")
        momentum_cuts = feature_cuts(leaves, "momentum")
        sums = np.zeros((len(price_cuts) + 1, len(momentum_cuts) + 1))
        row_spans = cell_spans(leaves, "price", price_cuts)
        column_spans = cell_spans(leaves, "momentum", momentum_cuts)
        for row_span, column_span, value in zip(
            row_spans, column_spans, leaves["leaf_value"]
        ):
            sums[row_span, column_span] += value
        return cls(price_cuts, momentum_cuts, sums)


def feature_cuts(leaves: pd.DataFrame, feature: str) -> np.ndarray:
    """Return the distinct finite leaf bounds for 'price' or 'momentum', in ascending order."""
    # The extra cut at zero gives an unused feature the two buckets that Bucketizer requires.
    bounds = np.concatenate([leaves[f"{feature}_from"], leaves[f"{feature}_to"], [0.0]])
    return np.unique(bounds[np.isfinite(bounds)] + 0.0)


def cell_spans(leaves: pd.DataFrame, feature: str, cuts: np.ndarray) -> list[slice]:
    """Return the slice of cells that each leaf covers along a feature's axis."""
    cell_starts = np.concatenate([[-math.inf], cuts])
    starts = np.searchsorted(cell_starts, leaves[f"{feature}_from"].to_numpy())
    stops = np.searchsorted(cell_starts, leaves[f"{feature}_to"].to_numpy())
    return [slice(*span) for span in zip(starts, stops)]


def collect_leaves(leaves: DataFrame) -> pd.DataFrame:
    """Collect the leaves to the driver in tree order, replacing null bounds with infinities."""
    filled_df = leaves.fillna(-math.inf, ["price_from", "momentum_from"]).fillna(
        math.inf, ["price_to", "momentum_to"]
    )
    return filled_df.toArrow().to_pandas().sort_values(["tree_no", "leaf_id"])


def leaf_grids(
    leaves: DataFrame, keys: Sequence[str], max_cells: int = MAX_GRID_CELLS
) -> dict[tuple[int, ...], list[LeafGrid]]:
    """Group the leaves by `keys` and build the grids that sum to each group's prediction."""
    return {
        tuple(map(int, key)): [
            LeafGrid.of(block) for block in _blocks(group, max_cells)
        ]
        for key, group in collect_leaves(leaves).groupby(list(keys))
    }


def _blocks(leaves: pd.DataFrame, max_cells: int) -> Iterator[pd.DataFrame]:
    """Split the leaves into blocks before each leaf that would grow a grid past `max_cells`."""
    bounds = leaves[
        ["price_from", "price_to", "momentum_from", "momentum_to"]
    ].to_numpy()
    base_edges = {-math.inf, 0.0, math.inf}
    start = 0
    price_edges = set(base_edges)
    momentum_edges = set(base_edges)
    for leaf_idx, leaf in enumerate(bounds.tolist()):
        price_edges.update(leaf[:2])
        momentum_edges.update(leaf[2:])
        if (
            leaf_idx > start
            and (len(price_edges) - 1) * (len(momentum_edges) - 1) > max_cells
        ):
            yield leaves.iloc[start:leaf_idx]
            start = leaf_idx
            price_edges = base_edges.union(leaf[:2])
            momentum_edges = base_edges.union(leaf[2:])
    yield leaves.iloc[start:]


class LeafModel:
    """Scores rows without a shuffle, using one broadcast grid per leaf block and horizon."""

    def __init__(self, leaves: DataFrame, max_cells: int = MAX_GRID_CELLS) -> None:
        self.leaves = leaves
        blocks: dict[int, dict[int, LeafGrid]] = {}
        for (horizon,), grids in leaf_grids(leaves, ["horizon"], max_cells).items():
            for block_idx, grid in enumerate(grids):
                blocks.setdefault(block_idx, {})[horizon] = grid
        self._blocks = [(grids, self._tabulate(grids)) for grids in blocks.values()]

    def horizons(self) -> set[int]:
        """Return the horizons that the model has leaves for."""
        return {horizon for grids, _ in self._blocks for horizon in grids}

    def features(self, horizon: int) -> list[str]:
        """Return the feature columns, which are the same for every horizon."""
        return list(LEAF_FEATURES.values())

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_cagr` from each row's horizon and features. Null features score as 0."""
        scored_df = df.selectExpr(
            "*",
            "coalesce(price_level, 0d) + 0d AS _price",
            "coalesce(price_momentum_3y, 0d) + 0d AS _momentum",
            "0d AS _sum",
        )
        for block_idx, (grids, lookup_df) in enumerate(self._blocks):
            if block_idx and block_idx % _GRIDS_PER_PASS == 0:
                # Truncate the query plan and limit how many grids an executor holds at once.
                scored_df = materialize(scored_df)
            scored_df = _add_block(scored_df, grids, lookup_df)
        return scored_df.selectExpr(*df.columns, "_sum AS predicted_cagr")

    def _tabulate(self, grids: Mapping[int, LeafGrid]) -> DataFrame:
        records = [
            {"horizon": horizon, "_row": row_idx, "_sums": sums}
            for horizon, grid in grids.items()
            for row_idx, sums in enumerate(grid.sums)
        ]
        schema = pa.schema(
            [
                ("horizon", pa.int32()),
                ("_row", pa.int32()),
                ("_sums", pa.list_(pa.float64())),
            ]
        )
        return self.leaves.sparkSession.createDataFrame(
            pa.Table.from_pylist(records, schema)
        )


def _add_block(
    df: DataFrame, grids: Mapping[int, LeafGrid], lookup_df: DataFrame
) -> DataFrame:
    bucket_specs = [
        (feature, f"{feature}_cell_{grid_idx}", [-math.inf, *cuts.tolist(), math.inf])
        for grid_idx, grid in enumerate(grids.values())
        for feature, cuts in (
            ("_price", grid.price_cuts),
            ("_momentum", grid.momentum_cuts),
        )
    ]
    input_cols, output_cols, splits = map(list, zip(*bucket_specs))
    bucketizer = Bucketizer(
        inputCols=input_cols, outputCols=output_cols, splitsArray=splits
    )
    row_idx, col_idx = (
        per_horizon(dict(zip(grids, map(F.col, names)))).cast("int")
        for names in (output_cols[0::2], output_cols[1::2])
    )
    return (
        bucketizer.transform(df)
        .withColumn("_row", row_idx)
        .join(F.broadcast(lookup_df), ["horizon", "_row"], "left")
        .withColumn("_sum", F.col("_sum") + F.zeroifnull(F.get("_sums", col_idx)))
        .drop("_row", "_sums", *output_cols)
    )
