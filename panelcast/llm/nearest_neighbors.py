"""Approximate nearest neighbours by inner product, with a pruned graph for each shard of vectors.

Vectors are hash-partitioned into shards of bounded size, so clusters cannot cause skew. Query
blocks are replicated to every shard, where a beam search finds candidates. These are scored exactly
and merged into a global top k. Each task searches one block against a bundle of shards and merges
their matches, so queries and matches are shuffled once per bundle rather than per shard.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    build_binary_column,
    flatten_column,
    counts_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from panelcast.llm.pruned_graph import Graph, GraphSettings
from panelcast.operators.ordering import top_per_group
from panelcast.operators.skew import get_shuffle_partitions
from panelcast.sources.code import ship_package
from panelcast.sources.scratch import materialize_parquet

SHARD_BYTES = 32 * 1024 * 1024

_MIN_SHARD_ROWS = 2048
_NODE_SCHEMA = (
    "width int, shard int, node int, ids array<long>, vector binary, edges binary,"
    " is_entry boolean, beam int"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 512
# Over-fetch candidates to allow for duplicate ids and near ties.
_EXTRA_CANDIDATES = 32


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored as a table of graph nodes, which can be saved to and loaded from Parquet.

    Rows are dropped if `vec_id` is null, or `embedding` is null, empty, all zero, or contains a null
    or non-finite component. Identical vectors in a shard share a node. Only vectors of the same
    dimension are compared. Other columns are ignored, and an empty table gives no matches.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: GraphSettings = GraphSettings(),
        shard_bytes: int = SHARD_BYTES,
    ) -> Self:
        """Index all valid rows. Shard count and size grow together, with size up to `shard_bytes`."""
        ship_package(vectors.sparkSession)
        valid_vectors = materialize_parquet(_filter_valid_vectors(vectors), "vectors")
        num_rows, num_bytes = _count_rows_and_bytes(valid_vectors)
        num_shards = math.ceil(
            max(1, math.sqrt(num_rows / _MIN_SHARD_ROWS), num_bytes / shard_bytes)
        )
        nodes = (
            valid_vectors.withColumn("shard", _hash_partition_id(num_shards))
            .repartitionById(num_shards, "shard")
            .groupBy("width", "shard")
            .applyInArrow(lambda shard: _build_shard(shard, settings), _NODE_SCHEMA)
        )
        return cls(materialize_parquet(nodes, "vector-index"))

    def search(
        self,
        queries: DataFrame,
        count: int = 20,
        block_size: int = 65_536,
        task_bytes: int = 64 * 1024 * 1024,
    ) -> DataFrame:
        """Return the top `count` matches found per query: `query_id`, `rank`, `vec_id` and `score`.

        The score is the exact inner product in double precision, and ties go to the smaller id.
        Rows with the query's own id are excluded. Duplicate ids, in the queries or in the index,
        count once with their highest score. A task holds about `task_bytes` of shards (at least
        one) and as many bytes of queries (at most `block_size` rows). Neither affects the results.
        """
        if count < 1:
            raise ValueError(f"Cannot search for {count} neighbours")
        spark = queries.sparkSession
        ship_package(spark)
        valid_queries = materialize_parquet(_filter_valid_vectors(queries), "queries")
        num_bundles, num_blocks = self._grid(valid_queries, block_size, task_bytes)
        num_tasks = min(
            num_bundles * num_blocks, max(num_bundles, get_shuffle_partitions(spark))
        )
        task_id = (
            (F.col("block").cast("long") * num_bundles + F.col("bundle")) % num_tasks
        ).cast("int")

        def replicate_and_group(
            col_name: str, num_copies: int, df: DataFrame
        ) -> GroupedData:
            replicated = df.withColumn(
                col_name, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
            )
            partitioned = replicated.withColumn("task", task_id).repartitionById(
                num_tasks, "task"
            )
            return partitioned.groupBy("task", "width", "bundle", "block")

        matches = (
            replicate_and_group(
                "block",
                num_blocks,
                self.nodes.withColumn("bundle", F.col("shard") % num_bundles),
            )
            .cogroup(
                replicate_and_group(
                    "bundle",
                    num_bundles,
                    valid_queries.withColumn("block", _hash_partition_id(num_blocks)),
                )
            )
            .applyInArrow(
                lambda nodes, block: _search_bundle(nodes, block, count), _MATCH_SCHEMA
            )
        )
        deduped = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        top_k = top_per_group(deduped, ["query_id"], [-F.col("score"), "vec_id"], count)
        return top_k.select(
            "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
        )

    def _grid(
        self, queries: DataFrame, block_size: int, task_bytes: int
    ) -> tuple[int, int]:
        """Return the shard bundle and query block counts, using smaller bundles to fill idle cores."""
        num_queries, query_bytes = _count_rows_and_bytes(queries)
        num_blocks = max(
            1, math.ceil(num_queries / block_size), math.ceil(query_bytes / task_bytes)
        )
        size = F.sum(
            F.octet_length("vector") + F.octet_length("edges") + 8 * F.size("ids")
        )
        max_shard, index_bytes = self.nodes.agg(
            F.zeroifnull(F.max("shard")), F.zeroifnull(size)
        ).first()
        min_bundles = math.ceil(
            queries.sparkSession.sparkContext.defaultParallelism / num_blocks
        )
        return (
            min(max_shard + 1, max(min_bundles, math.ceil(index_bytes / task_bytes))),
            num_blocks,
        )


@dataclass(frozen=True)
class _Shard:
    """An in-memory shard: its graph, its beam width, and each node's vector and ids."""

    graph: Graph
    vectors: np.ndarray
    ids: pa.ListArray
    beam: int

    @classmethod
    def of(cls, nodes: pa.Table, count: int) -> Self:
        """Load a shard for top-`count` searches from rows sorted by node."""
        graph = Graph(
            _from_binary(nodes["edges"], np.int32), np.flatnonzero(nodes["is_entry"])
        )
        # Equal vectors tie, so only a node's smallest ids can rank; one of them may be the query's.
        ids = pc.list_slice(nodes["ids"].combine_chunks(), 0, count + 1)
        beam_width = max(nodes["beam"][0].as_py(), 2 * count)
        return cls(graph, _from_binary(nodes["vector"], np.float64), ids, beam_width)

    def candidates(self, queries: pa.Table, count: int) -> pa.Table:
        """Return the top beam search candidates for each query, with their exact scores."""
        query_matrix = _to_matrix(queries)
        num_nodes = len(self.vectors)
        node_idx = self.graph.search(self.vectors, query_matrix, self.beam)[
            :, : 2 * count + _EXTRA_CANDIDATES
        ]
        query_idx, node_idx = (
            np.nonzero(node_idx < num_nodes)[0],
            node_idx[node_idx < num_nodes],
        )
        # Summing component by component gives equal vectors exactly equal scores in every shard.
        scores = sum(
            q[query_idx] * v[node_idx] for q, v in zip(query_matrix.T, self.vectors.T)
        )
        id_lists = self.ids.take(node_idx)
        id_counts = id_lists.value_lengths().to_numpy()
        query_ids = queries["vec_id"].to_numpy()[np.repeat(query_idx, id_counts)]
        columns = [query_ids, id_lists.flatten(), np.repeat(scores, id_counts)]
        return pa.table(columns, schema=_MATCH_ARROW_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("width"),
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero).distinct()


def _count_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    return df.agg(F.count("*"), F.zeroifnull(8 * F.sum("width"))).first()


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions)).cast("int")


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _to_binary(matrix: np.ndarray) -> pa.Array:
    return build_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _from_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return flatten_column(column.combine_chunks(), dtype)[0].reshape(len(column), -1)


def _build_shard(table: pa.Table, settings: GraphSettings) -> pa.Table:
    vectors, row_to_node = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    counts = np.bincount(row_to_node)
    graph = Graph.build(vectors, settings)
    node_idx = np.arange(len(vectors), dtype=np.int32)
    ids = table["vec_id"].to_numpy()
    ids_by_node = ids[np.lexsort((ids, row_to_node))]
    return pa.table(
        {
            "width": table["width"][: len(vectors)],
            "shard": table["shard"][: len(vectors)],
            "node": node_idx,
            "ids": pa.ListArray.from_arrays(
                counts_to_offsets(counts).astype(np.int32), ids_by_node
            ),
            "vector": _to_binary(vectors),
            "edges": _to_binary(graph.edges),
            "is_entry": np.isin(node_idx, graph.entries),
            "beam": np.full_like(node_idx, graph.sufficient_beam(vectors, settings)),
        }
    )


def _search_bundle(nodes: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """Return the top `count` matches for each query across a bundle of shards."""
    if not (len(nodes) and len(queries)):
        return _MATCH_ARROW_SCHEMA.empty_table()
    shard_ids = nodes["shard"].to_numpy()
    order = np.lexsort((nodes["node"].to_numpy(), shard_ids))
    spans = pairwise(find_run_offsets(shard_ids[order]))
    shards = [_Shard.of(nodes.take(order[start:end]), count) for start, end in spans]

    matches = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        shard_matches = [
            _select_top_k(shard.candidates(batch, count), count) for shard in shards
        ]
        matches.append(_select_top_k(pa.concat_tables(shard_matches), count))
    return pa.concat_tables(matches)


def _select_top_k(matches: pa.Table, count: int) -> pa.Table:
    """Return each query's top `count` ids, deduplicated by highest score and without self-matches."""
    query_ids, vec_ids, scores = (column.to_numpy() for column in matches.columns)
    by_id = np.lexsort((-scores, vec_ids, query_ids))
    deduped = by_id[find_run_offsets(query_ids[by_id], vec_ids[by_id])[:-1]]
    non_self = deduped[query_ids[deduped] != vec_ids[deduped]]
    order = non_self[np.lexsort((-scores[non_self], query_ids[non_self]))]
    return matches.take(
        order[concat_ranges(0, np.diff(find_run_offsets(query_ids[order]))) < count]
    )
