"""Exact top-k maximum inner product search over vectors partitioned by L2 norm.

Vectors are range-partitioned by norm into shards of bounded size, which each task splits further
into buckets (see `length_buckets`). Shards are searched in waves (batches), in descending norm
order. After each wave, a query's k-th best match becomes its threshold. The query stays active
only if the largest remaining norm could reach that threshold. The threshold is passed to later
shards, so they can prune from their first bucket and return only matches that would make the top k.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.integer_vectors import quantize_vectors, to_padded_matrix
from panelcast.llm.length_buckets import (
    HIGHEST,
    LOWEST,
    PRUNING_TOLERANCE,
    TopKMatches,
    VectorBatch,
    bucket_by_length,
)
from panelcast.operators.ordering import top_per_group
from panelcast.operators.skew import get_shuffle_partitions
from panelcast.sources.code import ship_package
from panelcast.sources.outputs import read_parquet, write_parquet
from panelcast.sources.scratch import IterationCheckpoint, materialize_parquet
from panelcast.sources.summaries import build_summary_table

TASK_BYTES = 32 * 1024 * 1024

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_MATCH_BYTES = 24
_SHARD_BATCH_GROWTH_FACTOR = 8
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class VectorNormIndex:
    """An index of `vec_id`, quantized `point`, `length` and `shard`; shard 0 has the largest norms.

    Each component x is quantized to floor(scale * x). Rows are dropped if `vec_id` is null, or if
    `embedding` is null or contains a null or non-finite component. Zero and empty vectors are
    kept, and vectors with fewer dimensions are zero-padded. Other columns are ignored, and an
    empty index returns no matches.
    """

    rows: DataFrame
    scale: int

    @classmethod
    def build(
        cls, vectors: DataFrame, scale: int = 1024, shard_bytes: int = TASK_BYTES
    ) -> Self:
        """Index all valid rows. Vectors with equal norms are split across shards by id."""
        checkpoint = IterationCheckpoint("length-index")
        df = checkpoint.advance(_quantize_with_norms(vectors, scale))
        num_shards = max(1, math.ceil(_estimate_task_bytes(df) / shard_bytes))
        by_norm = df.repartitionByRange(
            num_shards, F.desc("length"), "vec_id", F.xxhash64("point")
        )
        return cls(
            checkpoint.advance(by_norm.withColumn("shard", F.spark_partition_id())),
            scale,
        )

    def save(self, path: str) -> int:
        """Write the index to `path` for reuse across applications and return the vector count."""
        return write_parquet(
            self.rows.withMetadata("point", {"scale": self.scale}), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest index saved at `path`. Raise if it is missing or not a valid index."""
        df = read_parquet(spark, path, "the length index")
        if "point" not in df.columns or "scale" not in df.schema["point"].metadata:
            raise ValueError(f"The table at {path} is no saved length index")
        return cls(df, df.schema["point"].metadata["scale"])

    def search(
        self, queries: DataFrame, count: int = 10, block_bytes: int = TASK_BYTES
    ) -> DataFrame:
        """Return each query's top `count` inner products as `query_id`, `rank`, `vec_id`, `score`.

        Ties are broken by ascending id, and rows with the query's own id are excluded. Duplicate
        query or index ids are deduplicated, keeping the best score. Scores saturate at the int64
        limits. Each task holds one shard and about `block_bytes` of queries and their matches.
        Neither size affects the result.
        """
        if count < 1:
            raise ValueError(f"Cannot search for {count} matches")
        spark = queries.sparkSession
        ship_package(spark)
        query_df = materialize_parquet(
            _quantize_with_norms(queries, self.scale), "queries"
        )
        top_k = build_summary_table(spark, [], f"{_MATCH_SCHEMA}, rank_no int")
        checkpoint = IterationCheckpoint("matches")
        for shards, max_norm in self._waves():
            active_df = _prune_queries(
                query_df, top_k.where(F.col("rank_no") == count), max_norm
            )
            if not (nbytes := _estimate_task_bytes(active_df, count * _MATCH_BYTES)):
                break
            matches = self._search_wave(
                shards, active_df, math.ceil(nbytes / block_bytes), count
            )
            top_k = checkpoint.advance(
                _top_k_matches(top_k.drop("rank_no").union(matches), count)
            )
        return top_k.select(
            "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
        )

    def _waves(self) -> list[tuple[range, float]]:
        """Return each wave's shard range and max norm. Exponential growth limits the wave count."""
        wave = F.ceil(F.log(float(_SHARD_BATCH_GROWTH_FACTOR), F.col("shard") + 1))
        bounds = self.rows.groupBy(wave).agg(
            F.min("shard"), F.max("shard"), F.max("length")
        )
        return [
            (range(low, high + 1), norm)
            for _, low, high, norm in sorted(bounds.collect())
        ]

    def _search_wave(
        self, shards: range, queries: DataFrame, num_blocks: int, count: int
    ) -> DataFrame:
        """Find candidate matches by searching each (shard, query block) pair in parallel."""
        pair_id = F.col("block").cast("long") * len(shards) + F.col("shard")
        num_tasks = min(
            len(shards) * num_blocks,
            max(len(shards), get_shuffle_partitions(queries.sparkSession)),
        )

        def replicate_and_group(
            col_name: str, keys: range, df: DataFrame
        ) -> GroupedData:
            key = F.explode(F.sequence(F.lit(keys[0]), F.lit(keys[-1])))
            replicated = df.withColumn(col_name, key).withColumn(
                "task", (pair_id % num_tasks).cast("int")
            )
            return replicated.repartitionById(num_tasks, "task").groupBy(
                "task", "shard", "block"
            )

        index_df = self.rows.where(F.col("shard").between(shards[0], shards[-1]))
        block = F.pmod(F.xxhash64("vec_id", "point"), F.lit(num_blocks)).cast("int")
        return (
            replicate_and_group("block", range(num_blocks), index_df)
            .cogroup(
                replicate_and_group("shard", shards, queries.withColumn("block", block))
            )
            .applyInArrow(
                lambda shard, batch: _search_shard(shard, batch, count), _MATCH_SCHEMA
            )
        )


def _quantize_with_norms(vectors: DataFrame, scale: int) -> DataFrame:
    def add_square(acc: Column, value: Column) -> Column:
        return acc + value.cast("double") * value

    df = quantize_vectors(vectors, scale, F.col("vec_id").cast("long").alias("vec_id"))
    norm = F.sqrt(F.aggregate("point", F.lit(0.0), add_square))
    return df.where("vec_id IS NOT NULL").distinct().withColumn("length", norm)


def _estimate_task_bytes(df: DataFrame, row_overhead: int = 0) -> int:
    """Estimate the task memory, in bytes, needed for the rows' ids, norms and points."""
    return (
        df.agg(F.sum(8 * (F.size("point").cast("long") + 2) + row_overhead)).first()[0]
        or 0
    )


def _prune_queries(
    queries: DataFrame, kth_matches: DataFrame, max_norm: float
) -> DataFrame:
    """Join queries to their thresholds, dropping those no vector within `max_norm` can reach."""
    thresholds = kth_matches.selectExpr(
        "query_id AS vec_id", "score AS bar_score", "vec_id AS bar_id"
    )
    reachable = F.col("length") * max_norm >= (1 - PRUNING_TOLERANCE) * F.col(
        "bar_score"
    )
    return queries.join(thresholds, "vec_id", "left").where(
        F.col("bar_score").isNull() | reachable
    )


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_per_group(
        deduplicated, ["query_id"], [F.bitwise_not("score"), "vec_id"], count
    )


def _search_shard(shard: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """Return up to `count` matches per query that beat the query's threshold."""
    point_arrays = [table["point"].combine_chunks() for table in (shard, queries)]
    dim = max(
        points.value_lengths().to_numpy().max(initial=1) for points in point_arrays
    )
    index_vectors, query_vectors = (
        VectorBatch(
            table["vec_id"].to_numpy(),
            to_padded_matrix(points, dim),
            table["length"].to_numpy(),
        )
        for table, points in zip((shard, queries), point_arrays)
    )
    kth_scores = queries["bar_score"].fill_null(LOWEST).to_numpy()
    kth_ids = queries["bar_id"].fill_null(HIGHEST).to_numpy()

    # Batch queries by the minimum norm they need, so each batch stops at about the same bucket.
    order = np.argsort(kth_scores / np.maximum(query_vectors.lengths, 1))
    batches = np.array_split(order, max(1, math.ceil(len(order) / _QUERIES_PER_BATCH)))
    results = [
        TopKMatches(query_vectors[idx], count, kth_scores[idx], kth_ids[idx])
        for idx in batches
    ]
    for bucket in bucket_by_length(index_vectors):
        for top_k in results:
            bucket.search(top_k)
    column_names = ["query_id", "vec_id", "score"]
    return pa.concat_tables(
        pa.table(
            [top_k.queries.ids[top_k.askers], top_k.ids, top_k.scores], column_names
        )
        for top_k in results
    )
