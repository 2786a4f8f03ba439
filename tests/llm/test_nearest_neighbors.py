"""Tests for graph-based nearest neighbor search against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.nearest_neighbors import SHARD_BYTES, VectorIndex
from panelcast.llm.pruned_graph import Graph, GraphSettings, robust_prune
from tests.builders import make_df
from tests.comparison import collect_sorted

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def sample(kind, count=3000, width=48):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(count, width))
    if kind == "varied lengths":
        vectors *= rng.lognormal(0, 0.7, (count, 1))
    elif kind == "clusters":
        vectors = vectors[rng.integers(0, 40, count)] + 0.05 * vectors
    elif kind == "a third nearly equal":
        vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    elif kind == "a third equal":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize(
    "kind", ["uniform", "varied lengths", "clusters", "a third nearly equal"]
)
def test_single_graph_reaches_90_percent_recall(kind):
    vectors, settings = sample(kind), GraphSettings()
    neighbors = Graph.build(vectors, settings).search(
        vectors, vectors[::20], settings.search_beam
    )
    ground_truth = np.argsort(-vectors[::20] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:20])
                for expected, actual in zip(ground_truth, neighbors)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "width", [pytest.param(64, marks=pytest.mark.full_size), 384, 768]
)
def test_full_shard_reaches_90_percent_recall_on_held_out_queries_across_dimensions(
    width,
):
    vectors = sample("uniform", SHARD_BYTES // (8 * width) + 50, width)
    queries, vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [50]
    )
    graph = Graph.build(vectors, GraphSettings())
    neighbors = graph.search(
        vectors, queries, graph.sufficient_beam(vectors, GraphSettings())
    )
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:20])
                for expected, actual in zip(ground_truth, neighbors)
            ]
        )
        >= 0.9
    )


def test_wide_beam_reaches_every_node_of_sparse_graph():
    vectors = sample("clusters", 400)
    graph = Graph.build(vectors, GraphSettings(degree=2, build_beam=2))
    assert sorted(graph.search(vectors, vectors[:1], 400)[0]) == list(range(400))


@pytest.mark.parametrize(
    "alpha, kept", [(1.0, [1, 3]), (1.2, [1, 3, 4]), (3.0, [1, 3, 2, 4])]
)
def test_robust_prune_drops_candidates_occluded_by_selected_neighbor(alpha, kept):
    points = np.array([[0, 0], [1, 0], [2, 0], [-1.5, 0], [1, 9], [0, 0]], np.float32)
    candidates = np.array([[4, 3, 5, 2, 1]])
    settings = GraphSettings(degree=4, alpha=alpha)
    selected = robust_prune(points, np.array([0]), candidates, settings, width=4)[0]
    assert selected[selected < 5].tolist() == kept


def test_search_over_shards_and_blocks_has_high_recall_and_exact_scores(spark):
    vectors = sample("a third equal")
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, shard_bytes=1000 * 48 * 8)
    assert index.nodes.agg(F.sum(F.size("ids")), F.count_distinct("shard")).first() == (
        3000,
        3,
    )
    matches = collect_sorted(index.search(df.where("vec_id % 20 = 0"), block_size=60))

    hits = 0
    for query_id in range(0, 3000, 20):
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-exact_scores, kind="stable")
            if vec_id != query_id
        ][:20]
        _, ranks, ids, scores = zip(*matches[query_id : query_id + 20])
        assert ranks == tuple(range(1, 21)) and query_id not in ids
        assert list(zip(scores, ids)) == sorted(
            zip(scores, ids), key=lambda m: (-m[0], m[1])
        )
        np.testing.assert_allclose(scores, exact_scores[list(ids)], rtol=1e-12)
        hits += len(set(ids) & set(expected_ids))
    assert hits >= 0.95 * len(matches)


def test_bundled_shards_return_same_matches_as_individual_shards(spark):
    vectors = sample("a third equal", count=1200, width=8).tolist()
    df = make_df(
        spark, VECTOR_SCHEMA, [(i % 1100, vector) for i, vector in enumerate(vectors)]
    )
    index = VectorIndex.build(df, shard_bytes=60 * 8 * 8)
    queries = df.where("vec_id % 20 = 0")
    bundled = collect_sorted(index.search(queries, block_size=5))
    assert (
        bundled == collect_sorted(index.search(queries, task_bytes=4000))
        and len(bundled) == 55 * 20
    )


def test_single_vector_has_no_matches(spark):
    df = make_df(spark, VECTOR_SCHEMA, [(0, [1.0, 2.0])])
    assert collect_sorted(VectorIndex.build(df).search(df)) == []


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [-5.0, 0.0]),
        (2, [2.0, 7.0]),
    ]
    rows += [
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
        (4, [9.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    df = make_df(spark, VECTOR_SCHEMA, rows).withColumns(
        {"shard": F.lit("x"), "vector": F.lit("x")}
    )
    matches = VectorIndex.build(df).search(df.where("vec_id = 0 OR vec_id >= 4"))
    assert collect_sorted(matches) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_empty_input_returns_no_matches(spark):
    df = make_df(spark, VECTOR_SCHEMA, [])
    assert collect_sorted(VectorIndex.build(df).search(df)) == []
