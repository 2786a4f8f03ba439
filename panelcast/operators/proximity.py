"""Exact radius search on the globe, without all-pairs comparison in dense areas.

Positions are 3D Cartesian points, so the poles and the date line need no special handling and
great-circle distances become chord lengths. Space is divided into cubic grid cells one chord wide,
and only adjacent cells are paired. Pairs of sparse cells are compared point by point. Dense pairs
are resolved by their bounding boxes if fully inside or outside the radius, and otherwise subdivided.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.skew import salted_join
from panelcast.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
MAX_COMPARED_SITES = 128
_AXES = ("x", "y", "z")


def site(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert latitude and longitude in degrees to an Earth-centred x, y, z struct in km."""
    axis_distance = f"{EARTH_RADIUS_KM}d * cos(radians({lat}))"
    return F.expr(
        f"struct({axis_distance} * cos(radians({lon})) AS x, {axis_distance} * sin(radians({lon})) AS y,"
        f" {EARTH_RADIUS_KM}d * sin(radians({lat})) AS z)"
    )


def is_on_globe() -> Column:
    """Return false for a `site` built from non-finite coordinates, which has no neighbours."""
    return ~F.isnan("site.x")


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    if not 0 < surface_km <= math.pi * EARTH_RADIUS_KM:
        raise ValueError(f"Cannot search within {surface_km} km")
    return 2 * EARTH_RADIUS_KM * math.sin(surface_km / (2 * EARTH_RADIUS_KM))


def radius_self_join(
    sites_df: DataFrame,
    radius_km: float,
    value_cols: Sequence[str] = (),
    max_compared: int = MAX_COMPARED_SITES,
) -> DataFrame:
    """Match each distinct `site` exactly once to every site within the radius, including itself.

    Each row has `site`, `other` and the other site's `value_cols`. A dense cell entirely within the
    radius is aggregated into one row: `other` is a representative site and the values are summed.
    `sites_df` is read several times, so it should be materialized.
    """
    max_chord = chord_km(radius_km)
    match_dfs, unresolved_df = [], None
    for level in count():
        points_df = sites_df.where(is_on_globe()).withColumn(
            "cube", _grid_cell(max_chord, level)
        )
        cells_df = _summarize_cells(points_df, value_cols)
        candidates_df = (
            _adjacent_cell_pairs(cells_df)
            if unresolved_df is None
            else _subdivide_cell_pairs(unresolved_df, cells_df)
        )
        pairs_df = materialize(
            _classify_cell_pairs(candidates_df, max_chord, max_compared, level)
        )
        strategies = pairs_df.agg(F.collect_set("verdict")).first()[0]

        others_df = points_df.selectExpr(
            "cube AS other_cube", "site AS other", *value_cols
        )
        site_pairs_df = points_df.select("cube", "site").join(
            pairs_df.where("verdict = 'compare'").join(others_df, "other_cube"), "cube"
        )
        deltas = [f"site.{axis} - other.{axis}" for axis in _AXES]
        match_dfs.append(site_pairs_df.where(_is_within_distance(deltas, max_chord)))
        if "whole" in strategies:
            sums_df = cells_df.selectExpr(
                "cube AS other_cube", "sample AS other", *value_cols
            )
            contained_df = pairs_df.where("verdict = 'whole'").join(
                sums_df, "other_cube"
            )
            match_dfs.append(
                salted_join(
                    points_df.select("cube", "site"),
                    contained_df,
                    ["cube"],
                    ["site"],
                    "inner",
                )
            )
        if "halve" not in strategies:
            break
        unresolved_df = pairs_df.where("verdict = 'halve'")
    return reduce(
        DataFrame.union, [df.select("site", "other", *value_cols) for df in match_dfs]
    )


def _axis_struct_sql(template: str) -> str:
    """Build SQL for an x, y, z struct from a template in which {0} is the axis name."""
    return (
        "struct("
        + ", ".join(f"{template.format(axis)} AS {axis}" for axis in _AXES)
        + ")"
    )


def _grid_cell(max_chord: float, level: int) -> Column:
    return F.expr(_axis_struct_sql(f"floor(site.{{0}} / {max_chord / 2**level!r}d)"))


def _summarize_cells(points_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    bbox_sql = (
        f"struct(count(*) AS sites, {_axis_struct_sql('min(site.{0})')} AS low,"
        f" {_axis_struct_sql('max(site.{0})')} AS high)"
    )
    return points_df.groupBy("cube").agg(
        F.expr(bbox_sql).alias("box"),
        F.min("site").alias("sample"),
        *[F.expr(f"sum({name}) AS {name}") for name in value_cols],
    )


def _adjacent_cell_pairs(cells_df: DataFrame) -> DataFrame:
    offsets = ", ".join(
        f"struct({x} AS x, {y} AS y, {z} AS z)"
        for x, y, z in product((-1, 0, 1), repeat=3)
    )
    adjacent_df = cells_df.selectExpr(
        "cube", "box", f"explode(array({offsets})) AS step"
    ).selectExpr(
        "cube", "box", f"{_axis_struct_sql('cube.{0} + step.{0}')} AS other_cube"
    )
    return adjacent_df.join(
        cells_df.selectExpr("cube AS other_cube", "box AS other_box"), "other_cube"
    )


def _subdivide_cell_pairs(unresolved_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    parent_sql = _axis_struct_sql("shiftright(cube.{0}, 1)")
    children_df = cells_df.selectExpr(f"{parent_sql} AS parent", "cube", "box")
    return (
        unresolved_df.selectExpr("cube AS parent", "other_cube AS other_parent")
        .join(children_df, "parent")
        .join(
            children_df.toDF("other_parent", "other_cube", "other_box"), "other_parent"
        )
    )


def _classify_cell_pairs(
    candidates_df: DataFrame, max_chord: float, max_compared: int, level: int
) -> DataFrame:
    """Prune out-of-range cell pairs and assign each remaining pair a strategy in `verdict`."""
    min_deltas = [
        f"greatest(box.low.{axis} - other_box.high.{axis},"
        f" other_box.low.{axis} - box.high.{axis}, 0d)"
        for axis in _AXES
    ]
    max_deltas = [
        f"greatest(box.high.{axis} - other_box.low.{axis}, other_box.high.{axis} - box.low.{axis})"
        for axis in _AXES
    ]
    is_sparse = F.greatest("box.sites", "other_box.sites") <= max_compared
    is_contained = _is_within_distance(max_deltas, max_chord)
    # Aggregating whole cells needs extra joins, which only pay off in dense areas.
    strategy = F.when(
        is_contained if level else is_contained & ~is_sparse, "whole"
    ).when(is_sparse, "compare")
    in_range_df = candidates_df.where(_is_within_distance(min_deltas, max_chord))
    return in_range_df.select(
        "cube", "other_cube", strategy.otherwise("halve").alias("verdict")
    )


def _is_within_distance(deltas: Sequence[str], max_chord: float) -> Column:
    squared_distance = " + ".join(f"({delta}) * ({delta})" for delta in deltas)
    return F.expr(f"{squared_distance} <= {max_chord * max_chord!r}d")
