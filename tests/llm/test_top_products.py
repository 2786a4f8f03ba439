"""Tests comparing norm-bucketed top-k inner product search with brute-force search."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import definitions, queries
from panelcast.llm.documents import EMBEDDINGS
from panelcast.llm.length_buckets import (
    HIGHEST,
    LOWEST,
    TopKMatches,
    VectorBatch,
    bucket_by_length,
)
from panelcast.llm.top_products import VectorNormIndex
from tests.builders import make_df
from tests.comparison import assert_same_table, collect_sorted

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def sample(kind, count=4000, width=24):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(count, width))
    if kind == "clusters":
        vectors = vectors[rng.integers(0, 60, count)] + 0.02 * vectors
    elif kind == "a third equal":
        vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "varied lengths":
        vectors *= rng.lognormal(0, 1, (count, 1))
    return np.floor(1024 * vectors).astype(np.int64)


def brute_force_search(points, query_ids, count):
    matches = []
    for query in query_ids:
        scores = points @ points[query]
        top_rows = [
            row
            for row in np.argsort(-scores, kind="stable")[: count + 1]
            if row != query
        ]
        matches += [
            (query, rank, row, scores[row])
            for rank, row in enumerate(top_rows[:count], start=1)
        ]
    return matches


def measure_bucket_search_cost(points, query_ids, count):
    """Assert that bucket search matches brute force and return the fraction of inner products computed."""
    vectors = VectorBatch(
        np.arange(len(points)), points, np.linalg.norm(points, axis=1)
    )
    initial_thresholds = np.full(len(query_ids), LOWEST), np.full(
        len(query_ids), HIGHEST
    )
    top_k = TopKMatches(vectors[query_ids], count, *initial_thresholds)
    for bucket in bucket_by_length(vectors):
        bucket.search(top_k)
    expected = [
        (query, row, score)
        for query, _, row, score in brute_force_search(points, query_ids, count)
    ]
    assert list(zip(query_ids[top_k.askers], top_k.ids, top_k.scores)) == expected
    return top_k.products_taken / len(points) / len(query_ids)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(1, 6),
    st.sampled_from([1, 3, 40]),
    st.integers(1, 12),
)
def test_pruning_is_exact_with_ties_and_zero_vectors(seed, width, max_abs, count):
    points = np.random.default_rng(seed).integers(-max_abs, max_abs + 1, (2500, width))
    measure_bucket_search_cost(points, np.arange(0, 2500, 50), count)


@pytest.mark.parametrize(
    "kind, most",
    [("uniform", 1), ("a third equal", 1), ("varied lengths", 0.2), ("clusters", 0.6)],
)
def test_norm_and_coordinate_pruning_limit_search_cost(kind, most):
    assert measure_bucket_search_cost(sample(kind), np.arange(0, 4000, 40), 10) <= most


@pytest.mark.parametrize("kind", ["a third equal", "varied lengths"])
def test_search_across_shards_and_blocks_matches_brute_force(spark, kind):
    points = sample(kind, 1500)
    df = make_df(spark, VECTOR_SCHEMA, enumerate((points / 1024).tolist()))
    index = VectorNormIndex.build(df, shard_bytes=25_000)
    shard_sizes = [
        size for _, size in collect_sorted(index.rows.groupBy("shard").count())
    ]
    assert sum(shard_sizes) == 1500 and max(shard_sizes) < 250
    matches = index.search(df.where("vec_id % 25 = 0"), block_bytes=10_000)
    assert collect_sorted(matches) == brute_force_search(points, range(0, 1500, 25), 10)


def test_search_skips_low_norm_shards(spark, monkeypatch):
    df = make_df(spark, VECTOR_SCHEMA, [(i, [float(i)]) for i in range(1, 200)])
    index = VectorNormIndex.build(df, shard_bytes=400)
    search_wave = VectorNormIndex._search_wave
    visited = []

    def search_wave_spy(self, shards, *args):
        visited.extend(shards)
        return search_wave(self, shards, *args)

    monkeypatch.setattr(VectorNormIndex, "_search_wave", search_wave_spy)
    matches = index.search(df.where("vec_id = 1"), count=2)
    assert collect_sorted(matches, "vec_id") == [(198,), (199,)] and visited == [0]


def test_sample_results_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(EMBEDDINGS.path(sample_dir)).create_view("embeddings")
        expected = connection.sql(definitions.LARGEST_PRODUCTS_SQL).to_arrow_table()
    assert_same_table(queries.largest_products(spark, sample_dir).toArrow(), expected)


def test_edge_case_rows_return_expected_matches(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [-5.0, 0.0]),
        (2, [2.5, 7.0]),
    ]
    rows += [(1, [-0.5]), (None, [9.0, 9.0]), (4, []), (5, [0.0, -0.0, 0.0])]
    rows += enumerate([None, [1.0, None], [1.0, math.nan], [math.inf, 1.0]], start=10)
    conflicting_cols = {
        name: F.lit("x") for name in ("point", "length", "shard", "block", "score")
    }
    df = make_df(spark, VECTOR_SCHEMA, rows).withColumns(conflicting_cols)
    matches = VectorNormIndex.build(df, scale=1).search(
        df.where("vec_id = 0 OR vec_id >= 5")
    )
    assert collect_sorted(matches) == [
        *[(0, 1, 2, 2), (0, 2, 3, 2), (0, 3, 4, 0), (0, 4, 5, 0), (0, 5, 1, -1)],
        *[(5, i + 1, i, 0) for i in range(5)],
    ]


def test_inner_products_are_exact_up_to_int64_limit(spark):
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        enumerate([[2.0**31, 1.0], [2.0**31, 3.0], [-(2.0**40), 0.0]]),
    )
    matches = VectorNormIndex.build(df, scale=1).search(df.where("vec_id = 0"))
    assert collect_sorted(matches) == [(0, 1, 1, 2**62 + 3), (0, 2, 2, -(2**63))]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_matches(spark, rows):
    df = make_df(spark, VECTOR_SCHEMA, rows)
    matches = VectorNormIndex.build(df).search(df)
    assert collect_sorted(matches) == [] and matches.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_saved_index_preserves_scale_and_matches(spark, tmp_path):
    rng = np.random.default_rng(8)
    path = str(tmp_path / "index")
    points = rng.normal(size=(300, 6)) * rng.lognormal(size=(300, 1))
    vectors = make_df(
        spark, "vec_id bigint, embedding array<float>", enumerate(points.tolist())
    )
    original = VectorNormIndex.build(vectors, 50, shard_bytes=8000)
    query_df = vectors.where("vec_id < 9")
    assert original.save(path) == 300
    loaded = VectorNormIndex.load(spark, path)

    # A loaded index stays pinned to its version when an empty index is saved to the same path.
    assert VectorNormIndex.build(vectors.limit(0), 7).save(path) == 0
    assert collect_sorted(loaded.search(query_df)) == collect_sorted(
        original.search(query_df)
    )
    empty_index = VectorNormIndex.load(spark, path)
    assert (loaded.scale, empty_index.scale) == (50, 7) and empty_index.search(
        query_df
    ).isEmpty()

    vectors.write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="no saved length index"):
        VectorNormIndex.load(spark, str(tmp_path / "plain"))
