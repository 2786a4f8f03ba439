"""Embedding compression using product quantization (Jegou et al., 2011) with Ball k-means.

Each vector is split into equal-sized subvectors, and each subvector is encoded as the index of the
nearest centroid in its subspace's codebook. The codebooks are fitted on the full dataset.

Each iteration is a single pass that shuffles no vectors. Rows keep their previous codes to
warm-start Ball k-means, and each batch emits partial sums per centroid. Only those sums are
aggregated across tasks, so nothing larger than the codebooks is collected to the driver.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.names import quoted
from panelcast.llm.arrays import build_binary_column, flatten_column
from panelcast.llm.ball_kmeans import reassign
from panelcast.llm.integer_vectors import quantize_vectors, to_padded_matrix
from panelcast.llm.tasks import map_batches
from panelcast.sources import files
from panelcast.sources.scratch import IterationCheckpoint

_ASSIGNMENT_SCHEMA = "code binary, error long, tally array<decimal(38, 0)>"
_CENTROID_STATS_TYPE = pa.list_(pa.decimal128(38))
_ROWS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class QuantizationSettings:
    """Settings for `parts` codebooks of `entries` centroids, with quantization step 1 / `scale`."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.scale) < 1
            or self.rounds < 0
            or not 1 <= self.entries <= 256
        ):
            raise ValueError(
                "Codes need 1 to 256 entries, a part, a scale and no negative rounds"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in `entries` and indexed by (subspace, centroid, component)."""

    entries: np.ndarray
    scale: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks as a single JSON file to any file system Spark can access."""
        shape = self.entries.shape
        values = self.entries.ravel().tolist()
        payload = {"scale": self.scale, "shape": shape, "entries": values}
        files.write_text(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load saved codebooks. Raise if they are missing."""
        files.require_input(spark, path, "the codebooks")
        payload = json.loads(files.read_text(spark, path))
        return cls(
            np.array(payload["entries"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )

    def sha256(self) -> str:
        """Return the SHA-256 digest of the components as comma-separated decimal integers."""
        text = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(text.encode()).hexdigest()

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, on the original embedding scale."""
        codebooks = F.from_json(
            F.lit(str(self.entries.tolist())), "array<array<array<long>>>"
        )

        def get_centroid(codebook: Column, subspace: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast("int")
            ]

        return F.transform(
            F.flatten(F.transform(codebooks, get_centroid)), lambda x: x / self.scale
        )


def compress_vectors(
    vectors: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    carry: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks and return them with each row's `vec_id`, `carry` columns, `code` and `error`.

    `code` has one byte per subspace. `error` is the squared integer reconstruction error, or null
    on int64 overflow. Centroids are initialized from the vectors with the smallest ids, so the
    codebooks are smaller if there are too few rows. Each iteration updates a centroid to the
    floored mean of its assigned subvectors; centroids of empty clusters are unchanged. Distance
    ties are broken by the lowest centroid index.

    Rows are dropped if `embedding` is null or contains a null or non-finite component. The rest
    are zero-padded to a common dimension divisible by the number of subspaces. Rows with duplicate
    or null ids are kept; null ids sort last, and duplicate ids are ordered by vector. Other
    columns are ignored, and output columns replace `carry` columns of the same name. Empty input
    returns no rows and empty codebooks.
    """
    checkpoint = IterationCheckpoint("vector-codes")
    state = checkpoint.advance(_to_integer_points(vectors, settings.scale, carry))
    centroids = _init_centroids(state, settings)

    state = _with_initial_codes(state, settings.parts)
    for _ in range(settings.rounds):
        state = checkpoint.advance(_assign_codes(state, centroids))
        centroids = _update_centroids(state, centroids)
    codes = checkpoint.advance(
        _assign_codes(state, centroids).select("row.*", "code", "error")
    )
    return codes, Codebooks(centroids.astype(np.int64), settings.scale)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, carry: Sequence[str] = ()
) -> DataFrame:
    """Encode new vectors without refitting the codebooks, so existing codes remain valid.

    Rows and columns are handled as in `compress_vectors`, and no vectors are shuffled or
    persisted. Raise ValueError if the codebooks are empty or a vector exceeds their dimension.
    """
    num_subspaces, num_centroids, sub_dim = codebooks.entries.shape
    if not num_centroids:
        raise ValueError(
            "The codebooks have no entries, as they were fitted on no vectors"
        )
    points = _to_integer_points(vectors, codebooks.scale, carry)
    max_dim, max_abs = _max_dimension_and_magnitude(points)
    if max_dim > num_subspaces * sub_dim:
        raise ValueError(
            f"A vector has {max_dim} components, the codebooks {num_subspaces * sub_dim}"
        )
    centroids = _cast_to_safe_dtype(codebooks.entries, max_abs)
    return _assign_codes(_with_initial_codes(points, num_subspaces), centroids).select(
        "row.*", "code", "error"
    )


def _to_integer_points(
    vectors: DataFrame, scale: int, carry: Sequence[str]
) -> DataFrame:
    carry_cols = [
        quoted(name)
        for name in carry
        if name.lower() not in ("vec_id", "code", "error")
    ]
    row = F.struct(F.col("vec_id").cast("long").alias("vec_id"), *carry_cols).alias(
        "row"
    )
    return quantize_vectors(vectors, scale, row)


def _with_initial_codes(points: DataFrame, num_subspaces: int) -> DataFrame:
    """Add an initial `code` that assigns every subvector to centroid 0."""
    return points.withColumn("code", F.lit(bytes(num_subspaces)))


def _max_dimension_and_magnitude(points: DataFrame) -> tuple[int, int]:
    """Return the maximum vector dimension and the maximum absolute component value."""
    agg_exprs = (
        F.max(F.size("point")),
        F.min(F.array_min("point")),
        F.max(F.array_max("point")),
    )
    max_dim, min_value, max_value = points.agg(*map(F.zeroifnull, agg_exprs)).first()
    return max_dim, max(-min_value, max_value)


def _init_centroids(points: DataFrame, settings: QuantizationSettings) -> np.ndarray:
    max_dim, max_abs = _max_dimension_and_magnitude(points)
    sub_dim = math.ceil(max_dim / settings.parts)
    dim = sub_dim * settings.parts

    seed_df = points.orderBy(F.asc_nulls_last("row.vec_id"), "point").limit(
        settings.entries
    )
    seeds = to_padded_matrix(
        seed_df.select("point").toArrow()["point"].combine_chunks(), dim
    )
    centroids = seeds.reshape(len(seeds), settings.parts, sub_dim).transpose(1, 0, 2)
    return _cast_to_safe_dtype(centroids, max_abs)


def _cast_to_safe_dtype(centroids: np.ndarray, max_abs: int) -> np.ndarray:
    """Cast to int64, or to Python ints if distances to values up to `max_abs` could overflow."""
    num_subspaces, _, sub_dim = centroids.shape
    max_diff = 2 * max(
        max_abs, -int(centroids.min(initial=0)), int(centroids.max(initial=0))
    )
    return centroids.astype(
        np.int64 if 4 * num_subspaces * sub_dim * max_diff**2 < 2**63 else object
    )


def _assign_codes(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                yield _assign_batch(batch.slice(offset, _ROWS_PER_BATCH), centroids)

    schema = StructType(
        [
            state.schema["row"],
            state.schema["point"],
            *StructType.fromDDL(_ASSIGNMENT_SCHEMA),
        ]
    )
    return map_batches(state.select("row", "point", "code"), assign_partition, schema)


def _assign_batch(batch: pa.RecordBatch, centroids: np.ndarray) -> pa.RecordBatch:
    """Update codes and errors. The first row's `tally` has each centroid's sums, then its count."""
    num_subspaces, num_centroids, sub_dim = centroids.shape
    points = to_padded_matrix(batch["point"], num_subspaces * sub_dim).astype(
        centroids.dtype, copy=False
    )
    codes = (
        flatten_column(batch["code"], np.uint8)[0]
        .reshape(len(batch), num_subspaces)
        .copy()
    )
    errors = np.zeros(len(batch), centroids.dtype)
    stats = np.zeros((num_subspaces, num_centroids, sub_dim + 1), centroids.dtype)
    for i, subvectors in enumerate(np.hsplit(points, num_subspaces)):
        assignment = reassign(
            np.ascontiguousarray(subvectors), centroids[i], codes[:, i]
        )
        codes[:, i] = assignment.entries
        errors += assignment.errors
        np.add.at(
            stats[i],
            assignment.entries,
            np.column_stack([subvectors, np.ones_like(errors)]),
        )

    overflow = errors > np.iinfo(np.int64).max
    return pa.record_batch(
        {
            "row": batch["row"],
            "point": batch["point"],
            "code": build_binary_column(
                codes.ravel(), np.arange(len(batch) + 1) * num_subspaces
            ),
            "error": pa.array(
                np.where(overflow, 0, errors).astype(np.int64), mask=overflow
            ),
            "tally": pa.array(
                [stats.ravel().tolist(), *[None] * (len(batch) - 1)],
                _CENTROID_STATS_TYPE,
            ),
        }
    )


def _update_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    num_subspaces, num_centroids, sub_dim = centroids.shape
    totals_df = state.select(F.posexplode("tally")).groupBy("pos").sum("col")
    stats = np.array([int(total) for _, total in sorted(totals_df.collect())], object)
    sums, counts = np.split(
        stats.reshape(num_subspaces, num_centroids, sub_dim + 1), [sub_dim], axis=2
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        centroids.dtype
    )
