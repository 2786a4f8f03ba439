"""Find the historical cases most similar to a city today, as supporting evidence for its forecast.

This is an exact k-nearest-neighbor search. The n cases are partitioned into about sqrt(n) tiles of
equal row count. Each city's nearest tile is searched first. The distance to the k-th match there is
an upper bound for any better match, so a second pass searches only the tiles within that radius.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import has_multiple_values
from panelcast.operators.ordering import OrderedGroups, top_per_group
from panelcast.prices.snapshots import LABEL
from panelcast.sources.code import ship_package
from panelcast.sources.scratch import materialize

_SUBJECT_SCHEMA = "city_norm string, last_year int, x double, y double"
_MATCH_SCHEMA = "city_norm string, case_city string, case_year int, distance double, case_cagr double"
_MATCH_SORT_COLUMNS = ["distance", "case_city", "case_year"]
_MIN_TILE_CASES = 256
_SUBJECTS_PER_TASK = 20_000
_DISTANCES_PER_STEP = 1_000_000


def find_nearest_cases(
    subjects: DataFrame, cases: DataFrame, horizon: int = 5, count: int = 10
) -> DataFrame:
    """Return the nearest cases from other cities, and their growth, for each subject with momentum.

    A case is eligible if its outcome, `horizon` years later, was known by the subject's year. Log
    price and momentum are scaled by their standard deviations across the cases. Ties are broken by
    the smaller city key, then the earlier year.
    """
    ship_package(cases.sparkSession)
    axes = {"x": F.ln("price_level"), "y": F.col("price_momentum_3y")}
    stddevs = [
        F.when(has_multiple_values(axis), F.stddev_pop(axis)).otherwise(1.0)
        for axis in axes.values()
    ]
    num_cases, *scales = cases.agg(F.count("*"), *stddevs).first()
    coords = [
        (axis / scale).alias(name) for (name, axis), scale in zip(axes.items(), scales)
    ]

    case_points = cases.select("city_norm", "snapshot_year", LABEL, *coords)
    tiled_cases = _assign_tiles(
        case_points.toDF("case_city", "case_year", "case_cagr", *axes), num_cases, count
    )
    bound_exprs = [
        F.min("case_year"),
        *(agg_fn(axis) for axis in axes for agg_fn in (F.min, F.max)),
    ]
    # Small enough to collect and broadcast: there are about sqrt(num_cases) bounding boxes.
    tile_bounds = tiled_cases.groupBy("tile").agg(*bound_exprs).toArrow().columns
    tile_bounds = cases.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in tile_bounds]
    )

    last_year = (F.col("snapshot_year") - horizon).alias("last_year")
    subject_points = subjects.where("price_momentum_3y IS NOT NULL").select(
        "city_norm", last_year, *coords
    )
    subject_points = materialize(subject_points)
    initial_matches = _search_tiles(
        _find_candidate_tiles(subject_points, tile_bounds), tiled_cases, count
    )
    search_radii = initial_matches.where(F.col("rank_no") == count).selectExpr(
        "city_norm", "distance AS reach"
    )
    with_radius = subject_points.join(search_radii, "city_norm", "left").fillna(
        math.inf, ["reach"]
    )
    return _search_tiles(
        _find_candidate_tiles(with_radius, tile_bounds), tiled_cases, count
    ).select("city_norm", "rank_no", "case_city", "case_year", "distance", "case_cagr")


def _assign_tiles(cases: DataFrame, num_cases: int, count: int) -> DataFrame:
    """Partition the cases into strips by x, then each strip into tiles by y."""
    # Only the first `count` tied cases can rank. Keep one extra, as one may be the subject's own.
    cases = top_per_group(
        cases, ["x", "y", "case_year"], ["case_city"], count + 1
    ).drop("rank_no")
    cases_per_tile = max(_MIN_TILE_CASES, math.isqrt(num_cases))
    tiles_per_strip = math.isqrt(num_cases // cases_per_tile) + 1
    tiled_cases = cases.withColumn("tile", F.lit(0))
    for axis, size in (("x", cases_per_tile * tiles_per_strip), ("y", cases_per_tile)):
        ranked = OrderedGroups.of(
            materialize(tiled_cases), ["tile"], [axis, "case_city", "case_year"]
        )
        tile = F.expr(f"tile * {tiles_per_strip} + (place - 1) div {size}")
        tiled_cases = (
            ranked.number("place").result().withColumn("tile", tile).drop("place")
        )
    return materialize(tiled_cases)


def _find_candidate_tiles(subjects: DataFrame, tile_bounds: Broadcast) -> DataFrame:
    """Pair each subject with the tiles within `reach`, or the nearest if that column is absent."""

    def pair_with_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, first_year, x_min, x_max, y_min, y_max = tile_bounds.value
        chunk_size = max(1, _DISTANCES_PER_STEP // max(len(tiles), 1))
        for batch in batches:
            for offset in range(0, len(batch) if len(tiles) else 0, chunk_size):
                chunk = batch.slice(offset, chunk_size)
                last_year, x, y = (
                    values[:, None]
                    for values in _extract_year_and_coords(chunk, "last_year")
                )
                distances = np.sqrt(
                    (x.clip(x_min, x_max) - x) ** 2 + (y.clip(y_min, y_max) - y) ** 2
                )
                is_candidate = first_year <= last_year
                if "reach" in chunk.column_names:
                    is_candidate &= distances <= chunk["reach"].to_numpy()[:, None]
                else:
                    nearest = np.where(is_candidate, distances, np.inf).argmin(
                        axis=1, keepdims=True
                    )
                    is_candidate &= np.arange(len(tiles)) == nearest
                subject_idx, tile_idx = np.nonzero(is_candidate)
                subject_rows = chunk.select(["city_norm", "last_year", "x", "y"]).take(
                    subject_idx
                )
                yield subject_rows.append_column("tile", pa.array(tiles[tile_idx]))

    return materialize(
        subjects.mapInArrow(pair_with_tiles, f"{_SUBJECT_SCHEMA}, tile bigint")
    )


def _search_tiles(
    subject_tiles: DataFrame, tiled_cases: DataFrame, count: int
) -> DataFrame:
    """Return each subject's top matches in its tiles. Hot tiles are salted across several tasks."""

    def find_matches(subjects: pa.Table, cases: pa.Table) -> pa.Table:
        cases = cases.sort_by([(name, "ascending") for name in _MATCH_SORT_COLUMNS[1:]])
        cities = pa.chunked_array(
            cases["case_city"].chunks + subjects["city_norm"].chunks
        )
        city_codes = cities.combine_chunks().dictionary_encode().indices.to_numpy()
        case_year, case_x, case_y = _extract_year_and_coords(cases, "case_year")
        subject_points = zip(
            city_codes[len(cases) :], *_extract_year_and_coords(subjects, "last_year")
        )

        match_indices, match_distances = [], []
        for city_code, last_year, x, y in subject_points:
            eligible = np.flatnonzero(
                (case_year <= last_year) & (city_codes[: len(cases)] != city_code)
            )
            distances = np.sqrt(
                (case_x[eligible] - x) ** 2 + (case_y[eligible] - y) ** 2
            )
            kth_distance = (
                np.partition(distances, count - 1)[count - 1]
                if len(distances) > count
                else np.inf
            )
            candidates = np.flatnonzero(distances <= kth_distance)
            top_k = candidates[np.argsort(distances[candidates], kind="stable")[:count]]
            match_indices.append(eligible[top_k])
            match_distances.append(distances[top_k])
        subject_idx = np.repeat(
            np.arange(len(subjects)), [len(top_k) for top_k in match_indices]
        )
        return (
            cases.select(["case_city", "case_year", "case_cagr"])
            .take(np.concatenate(match_indices))
            .append_column("city_norm", subjects["city_norm"].take(subject_idx))
            .append_column("distance", pa.array(np.concatenate(match_distances)))
        )

    num_copies = F.ceil(F.count("*") / _SUBJECTS_PER_TASK).alias("copies")
    copies_per_tile = F.broadcast(
        materialize(subject_tiles.groupBy("tile").agg(num_copies))
    )
    subject_salt = F.pmod(F.xxhash64("city_norm"), F.col("copies"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    subjects, cases = (
        df.join(copies_per_tile, "tile")
        .withColumn("copy", salt)
        .groupBy("tile", "copy")
        for df, salt in ((subject_tiles, subject_salt), (tiled_cases, all_salts))
    )
    matches = subjects.cogroup(cases).applyInArrow(find_matches, _MATCH_SCHEMA)
    return top_per_group(matches, ["city_norm"], _MATCH_SORT_COLUMNS, count)


def _extract_year_and_coords(
    rows: pa.Table | pa.RecordBatch, year: str
) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in (year, "x", "y")]
