"""An exact Jaccard self-join on word shingles, using prefix filtering (Xiao et al., 2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
prefixes. Sets are joined on those prefix shingles, and three filters prune the candidate pairs:

- length: the smaller set is too small to reach the similarity threshold;
- position: too few shingles remain from the shared one onward;
- suffix: fixed pivots split the remaining shingles into buckets, whose sizes differ too much.

Each remaining candidate pair is verified once against the full sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import counts_to_offsets
from panelcast.llm.components import find_component_roots
from panelcast.llm.documents import filter_by_decisions, dedup_sort_key
from panelcast.llm.shingles import SET_KEY, CountingSettings, shingle_corpus
from panelcast.llm.tasks import map_batches
from panelcast.operators.skew import salted_join, with_group_stats
from panelcast.sources.scratch import materialize_parquet

_SUFFIX_PARTS = 16
_POSTING_COLUMNS = ["node", "size", "rest", "suffix"]
_PREFIX_SCHEMA = "shingle long, node long, size long, rest long, suffix array<int>"
_PAIR_COLUMNS = ["low", "high"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their `width`-word shingles have a Jaccard index of `percent` or more."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the similarity 1 to 100 percent"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets sharing `overlap` shingles meet the similarity threshold."""
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )

    def possible(self, left: Column, right: Column) -> Column:
        """Return whether two sets can match if these postings are their first shared shingle."""
        overlap_bounds = [
            F.least(left["suffix"][k], right["suffix"][k]) for k in range(_SUFFIX_PARTS)
        ]
        sizes = left["size"], right["size"]
        return (
            self.reached(F.least(*sizes), *sizes)
            & self.reached(F.least(left["rest"], right["rest"]), *sizes)
            & self.reached(reduce(add, overlap_bounds), *sizes)
        )


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for the self-join. A node is a distinct shingle set that may have a match.

    Texts are shingled in full. A null, empty or blank text has no shingles and matches nothing.
    A text shorter than the shingle width yields a single shingle of all its words. Every row is a
    document, even if its id is null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """

    members: DataFrame
    nodes: DataFrame
    prefixes: DataFrame
    similarity: SimilaritySettings
    tile_side: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: SimilaritySettings = SimilaritySettings(),
        counting: CountingSettings = CountingSettings(),
        tile_side: int = 512,
    ) -> Self:
        """Index documents. Skewed shingles are joined in tiles of `tile_side` sets per side."""
        members, sets = shingle_corpus(docs, similarity.width, counting)
        candidates = sets.where(
            100 * sets["shared"] >= similarity.percent * sets["size"].cast("long")
        )
        nodes = materialize_parquet(
            candidates.withColumn("node", F.monotonically_increasing_id()),
            "shingle-sets",
        )

        # A shingle's anchor is its most typical set: the one with the lowest share of rarer shingles.
        anchor_key = F.struct(
            (F.col("rest") / F.col("size")).alias("share"), *_POSTING_COLUMNS
        )
        postings = with_group_stats(
            map_batches(
                nodes,
                lambda batches: _build_prefix_postings(batches, similarity.percent),
                _PREFIX_SCHEMA,
            ),
            ["shingle"],
            ["node"],
            F.max(anchor_key).alias("anchor"),
            F.min("size").alias("smallest"),
            F.count("*").alias("sets"),
            few_groups=False,
        )
        posting = F.struct(*_POSTING_COLUMNS)
        anchor = F.col("anchor")
        can_match = similarity.reached(F.col("rest"), F.col("size"), F.col("smallest"))
        prefixes = postings.where((F.col("sets") > 1) & can_match).select(
            "shingle",
            *_POSTING_COLUMNS,
            F.when(similarity.possible(posting, anchor), anchor["node"]).alias(
                "anchor"
            ),
        )
        return cls(
            members,
            nodes,
            materialize_parquet(prefixes, "prefixes"),
            similarity,
            tile_side,
        )

    def membership(self) -> DataFrame:
        """Return each `doc_id` with its `class_id`, the smallest id with the same shingle set."""
        min_doc_id = F.min("doc_id").alias("first")
        members = with_group_stats(
            self.members, SET_KEY, ["row_no"], min_doc_id, few_groups=False
        )
        return members.selectExpr("doc_id", "IF(size = 0, doc_id, first) AS class_id")

    def links(self) -> DataFrame:
        """Return all matching pairs of `membership` classes: `class_id`, `other_id`, `jaccard`.

        Large near-duplicate clusters yield many pairs; `components` avoids enumerating them.
        """
        singleton_postings = self.prefixes.withColumn("root", F.col("node"))
        edges = self._verified(self._pairs_across(singleton_postings))
        classes = self.members.groupBy(*SET_KEY).agg(F.min("doc_id").alias("id"))
        node_class_ids = self.nodes.join(classes, SET_KEY).select("node", "id")
        for endpoint in _PAIR_COLUMNS:
            edges = salted_join(
                edges,
                node_class_ids.toDF(endpoint, f"{endpoint}_id"),
                [endpoint],
                _PAIR_COLUMNS,
            )
        return edges.select(
            F.least("low_id", "high_id").alias("class_id"),
            F.greatest("low_id", "high_id").alias("other_id"),
            "jaccard",
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_key` for each document.

        `component_id` is the smallest id in the document's connected component, including its own.
        `kept` marks the row with that id; ties between texts are broken by the smallest hash.
        """
        classes = self.members.groupBy(*SET_KEY).agg(
            F.min(dedup_sort_key()).alias("first")
        )
        node_roots = _with_root(self.nodes.select(*SET_KEY, "node"), self._roots())
        representatives = with_group_stats(
            node_roots.join(classes, SET_KEY),
            ["root"],
            ["node"],
            F.min("first").alias("leader"),
            few_groups=False,
        )
        labeled_classes = classes.join(
            representatives.select(*SET_KEY, "leader"), SET_KEY, "left"
        )
        representative = F.when(F.col("size") == 0, dedup_sort_key()).otherwise(
            F.coalesce("leader", "first")
        )
        return salted_join(self.members, labeled_classes, SET_KEY, ["row_no"]).select(
            "doc_id",
            F.col("size").cast("long").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            (representative == dedup_sort_key()).alias("kept"),
            "text_key",
        )

    def _roots(self) -> DataFrame:
        """Find the root of every connected node without enumerating pairs within a component.

        Each set is first compared with the anchors of its prefix, which merges a near-duplicate
        cluster in linear time. The join then covers all pairs still in different components.
        """
        anchor_pairs = _select_distinct_pairs(
            self.prefixes.where("node != anchor"), "node", "anchor"
        )
        roots = find_component_roots(
            self._verified(anchor_pairs).select(*_PAIR_COLUMNS)
        )
        remaining_pairs = self._pairs_across(
            _with_root(self.prefixes, roots), without=anchor_pairs
        )
        if (
            remaining_pairs.isEmpty()
            or (new_edges := self._verified(remaining_pairs)).isEmpty()
        ):
            return roots
        return find_component_roots(roots.union(new_edges.select(*_PAIR_COLUMNS)))

    def _pairs_across(
        self, postings: DataFrame, without: DataFrame | None = None
    ) -> DataFrame:
        """Return the pairs with different roots that share a prefix shingle and pass the filters.

        For each shingle, sets with the most frequent root are never joined with each other.
        """
        set_count = F.col("count")
        grids = (
            postings.groupBy("shingle", "root")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(F.struct(set_count, "root"))["root"].alias("main"),
                F.ceil(F.sum(set_count) / self.tile_side).alias("rows"),
                F.ceil((F.sum(set_count) - F.max(set_count)) / self.tile_side).alias(
                    "columns"
                ),
            )
            .where("columns > 0")
        )
        grid_postings = materialize_parquet(
            salted_join(postings, grids, ["shingle"], ["node"], "inner"), "postings"
        )

        def replicate_to_tiles(
            df: DataFrame, alias: str, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            return df.select(
                "shingle",
                F.pmod(F.xxhash64("node"), F.col(hash_axis)).alias(hash_axis),
                F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1)).alias(
                    replica_axis
                ),
                F.struct(*_POSTING_COLUMNS, "root", "main").alias(alias),
            )

        left, right = F.col("one"), F.col("other")
        joined = replicate_to_tiles(
            grid_postings.where("root != main"), "one", "columns", "rows"
        ).join(
            replicate_to_tiles(grid_postings, "other", "rows", "columns"),
            ["shingle", "rows", "columns"],
        )
        in_order = (right["root"] == right["main"]) | (left["root"] < right["root"])
        candidates = joined.where(in_order & self.similarity.possible(left, right))
        return _select_distinct_pairs(candidates, "one.node", "other.node", without)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the similarity threshold, with their `jaccard` index."""
        pairs_with_sets = pairs
        for endpoint in _PAIR_COLUMNS:
            set_struct = F.struct("size", "shingles", "weights").alias(
                f"{endpoint}_set"
            )
            sets = self.nodes.select(F.col("node").alias(endpoint), set_struct)
            pairs_with_sets = salted_join(
                pairs_with_sets, sets, [endpoint], _PAIR_COLUMNS, "inner", demand=pairs
            )
        overlaps = map_batches(
            pairs_with_sets,
            _compute_overlaps,
            "low long, high long, size long, other_size long, overlap long",
        )
        overlap, size, other_size = map(F.col, ["overlap", "size", "other_size"])
        jaccard = (overlap / (size + other_size - overlap)).alias("jaccard")
        edges = overlaps.where(self.similarity.reached(overlap, size, other_size))
        return materialize_parquet(edges.select(*_PAIR_COLUMNS, jaccard), "links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep each component's row with the smallest id, unchanged. Repeated rows are deduplicated."""
    return filter_by_decisions(
        docs, JaccardJoin.of(docs, similarity).components(), once=True
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _select_distinct_pairs(
    df: DataFrame, left_col: str, right_col: str, without: DataFrame | None = None
) -> DataFrame:
    pairs = (
        df.select(F.least(left_col, right_col), F.greatest(left_col, right_col))
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )
    return materialize_parquet(
        pairs if without is None else pairs.join(without, _PAIR_COLUMNS, "left_anti"),
        "pairs",
    )


def _build_prefix_postings(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Emit a posting for each run of shingles that starts in its set's prefix.

    `rest` counts the set's shingles from that run onward, and `suffix` splits it by hash bucket.
    """
    for batch in batches:
        shingles, weights = (
            batch[name].flatten().to_numpy() for name in ("shingles", "weights")
        )
        counts = batch["shingles"].value_lengths().to_numpy()
        set_indices = np.repeat(np.arange(len(counts)), counts)
        ends = counts_to_offsets(counts)[1:][set_indices]
        sizes = batch["size"].to_numpy().astype(np.int64)

        cum_weights = counts_to_offsets(weights)
        remaining = cum_weights[ends] - cum_weights[:-1]
        prefix = np.flatnonzero(100 * remaining >= percent * sizes[set_indices])
        buckets = shingles % _SUFFIX_PARTS
        suffix = np.empty((len(prefix), _SUFFIX_PARTS), np.int32)
        for bucket in range(_SUFFIX_PARTS):
            cum_weights = counts_to_offsets(weights * (buckets == bucket))
            suffix[:, bucket] = cum_weights[ends[prefix]] - cum_weights[prefix]
        suffix_offsets = np.arange(len(prefix) + 1, dtype=np.int32) * _SUFFIX_PARTS
        yield pa.record_batch(
            {
                "shingle": shingles[prefix],
                "node": batch["node"].take(set_indices[prefix]),
                "size": sizes[set_indices[prefix]],
                "rest": remaining[prefix],
                "suffix": pa.ListArray.from_arrays(suffix_offsets, suffix.ravel()),
            }
        )


def _compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low, high = batch["low_set"], batch["high_set"]
        overlaps = []
        for fields in zip(
            low.field("weights"), low.field("shingles"), high.field("shingles")
        ):
            weights, low_shingles, high_shingles = (
                field.values.to_numpy() for field in fields
            )
            shared_indices = np.intersect1d(
                low_shingles, high_shingles, assume_unique=True, return_indices=True
            )[1]
            overlaps.append(weights[shared_indices].sum())
        yield pa.record_batch(
            {
                "low": batch["low"],
                "high": batch["high"],
                "size": low.field("size").cast(pa.int64()),
                "other_size": high.field("size").cast(pa.int64()),
                "overlap": pa.array(overlaps, pa.int64()),
            }
        )
