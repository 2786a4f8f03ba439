"""Single-linkage spatial clustering: connected components of sites within a link distance.

Space is divided into grid cells small enough that all sites in a cell are linked. The resulting
cell graph is bounded by the size of the globe, regardless of the number of sites. Components are
computed per tile, and only cross-tile edges move on to the next, coarser level. This takes two or
three iterations, whereas label propagation would take one per edge of the longest chain.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.proximity import (
    EARTH_RADIUS_KM,
    MAX_COMPARED_SITES,
    chord_km,
    is_on_globe,
    radius_self_join,
)
from panelcast.operators.skew import salted_join
from panelcast.sources.scratch import materialize

_BITS_PER_AXIS = 21
_BITS_PER_STEP = 6


def with_clusters(
    df: DataFrame, link_km: float, id_col: str, max_compared: int = MAX_COMPARED_SITES
) -> DataFrame:
    """Add a `cluster` key identifying the connected component of each row's `site`.

    `df` is read several times, so it should be materialized.
    """
    cell_km = chord_km(link_km) / math.sqrt(3) * 0.999
    index_bits = math.ceil(2 * EARTH_RADIUS_KM / cell_km).bit_length()
    if index_bits > _BITS_PER_AXIS:
        raise ValueError(
            f"Links of {link_km} km are too short to number the cells of the globe"
        )

    sites_df = materialize(df.select("site").distinct())
    edges_df = radius_self_join(sites_df, link_km, max_compared=max_compared).select(
        _cell("site", cell_km).alias("a"), _cell("other", cell_km).alias("b")
    )
    merged_df = None
    for tile_bits in range(_BITS_PER_STEP, index_bits + _BITS_PER_STEP, _BITS_PER_STEP):
        edges_df = materialize(
            edges_df.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        tile = _tile("a", tile_bits)
        same_tile = tile == _tile("b", tile_bits)
        roots_df = materialize(
            _roots_per_tile(edges_df.where(same_tile).withColumn("tile", tile))
        )
        edges_df = _relabel_with_roots(
            _relabel_with_roots(edges_df.where(~same_tile), "a", roots_df),
            "b",
            roots_df,
        )
        merged_df = (
            roots_df
            if merged_df is None
            else _relabel_with_roots(merged_df, "root", roots_df).unionByName(roots_df)
        )

    joined_df = salted_join(
        df.withColumn("cell", _cell("site", cell_km)), merged_df, ["cell"], [id_col]
    )
    singleton_id = F.when(~is_on_globe(), F.col(id_col)).alias("alone")
    cluster_key = F.struct(F.coalesce("root", "cell").alias("root"), singleton_id)
    return joined_df.withColumn("cluster", cluster_key).drop("cell", "root")


def _cell(site_col: str, cell_km: float) -> Column:
    """Return a site's cell ID, with its three grid indices bit-packed into one integer."""
    indices = [
        f"floor(({site_col}.{axis} + {EARTH_RADIUS_KM}d) / {cell_km!r}d)"
        for axis in "xyz"
    ]
    shifted = [
        f"shiftleft({index}, {i * _BITS_PER_AXIS})" for i, index in enumerate(indices)
    ]
    return F.expr(" + ".join(shifted))


def _tile(cell_col: str, tile_bits: int) -> Column:
    """Return a cell's tile ID by clearing the lowest `tile_bits` bits of each index."""
    axis_mask = (2**_BITS_PER_AXIS - 1) >> tile_bits << tile_bits
    return F.col(cell_col).bitwiseAND(
        sum(axis_mask << i * _BITS_PER_AXIS for i in range(3))
    )


def _relabel_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(roots_df.toDF(column, "_root"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _roots_per_tile(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `cell` to its `root`, the smallest cell ID of its component in the tile."""

    def union_find(tile_edges: pa.Table) -> pa.Table:
        parent: dict[int, int] = {}

        def find_root(cell: int) -> int:
            while cell in parent:
                parent[cell] = parent.get(parent[cell], parent[cell])
                cell = parent[cell]
            return cell

        for a, b in zip(tile_edges["a"].to_pylist(), tile_edges["b"].to_pylist()):
            low, high = sorted((find_root(a), find_root(b)))
            if low != high:
                parent[high] = low
        cells = list(parent)
        return pa.table({"cell": cells, "root": [find_root(cell) for cell in cells]})

    return edges_df.groupBy("tile").applyInArrow(union_find, "cell bigint, root bigint")
