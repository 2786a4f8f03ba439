"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm.jaccard_join import (
    JaccardJoin,
    SimilaritySettings,
    drop_near_duplicates,
)
from panelcast.llm.shingles import CountingSettings, find_shared_runs
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
)

# Low limits so that small inputs exercise the hot-shingle and multi-bucket code paths.
SMALL_COUNTING_LIMITS = CountingSettings(
    bucket_shingles=700, hot_frequency=4, max_hot=40, step_shingles=150
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(rows, similarity):
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= similarity.percent * union_size
        ):
            yield a, b, intersection_size / union_size


def brute_force(rows, similarity=SimilaritySettings()):
    components = [{i} for i in range(len(rows))]
    for a, b, _ in brute_force_similar_pairs(rows, similarity):
        merged = components[a] | components[b]
        for i in merged:
            components[i] = merged
    for (doc_id, text), component in zip(rows, components):
        ids = [rows[i][0] for i in component if rows[i][0] is not None]
        yield doc_id, len(shingles(text, similarity.width)), min(ids, default=None)


def generate_near_duplicates(seed):
    """Generate variants, revision chains and excerpts of a few texts, many near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster in range(5):
        variants = [generate_text((seed, cluster), rng.randint(40, 140))]
        for i in range(25):
            words = replace_random_words(
                rng.choice(variants), (seed, cluster, i), rng.randint(0, 3)
            ).split()
            start = rng.randint(0, 4)
            end = len(words) - rng.randint(0, 3)
            variants.append(" ".join(words[start:end]))
        texts += variants
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity, counting, tile_side",
    [
        (SimilaritySettings(), CountingSettings(), 512),
        (SimilaritySettings(), SMALL_COUNTING_LIMITS, 3),
        (SimilaritySettings(1, 75), SMALL_COUNTING_LIMITS, 5),
    ],
)
def test_links_and_components_match_brute_force(spark, similarity, counting, tile_side):
    rows = generate_near_duplicates(tile_side)
    join = JaccardJoin.of(documents(spark, rows), similarity, counting, tile_side)
    actual = collect_sorted(join.components(), "doc_id", "n_shingles", "component_id")
    assert actual == sort_rows(brute_force(rows, similarity))

    class_by_doc_id = dict(collect_sorted(join.membership()))
    classes = [class_by_doc_id[doc_id] for doc_id, _ in rows]
    expected_links = {
        (*sorted([classes[a], classes[b]]), j)
        for a, b, j in brute_force_similar_pairs(rows, similarity)
    }
    assert all(
        (left == right) == (jaccard == 1) for left, right, jaccard in expected_links
    )
    assert collect_sorted(join.links()) == sort_rows(
        link for link in expected_links if link[2] < 1
    )


def test_handles_edge_case_rows_case_folding_and_exact_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, "Three\tSHORT words"),
        (5, "three short\nwords "),
        (6, "three short"),
        (7, "É"),
        (8, "é"),
        (9, "A text without an id"),
        (10, replace_random_words(EDGE_CASE_ROWS[3][1], 1, 500)),
    ]
    docs = documents(spark, rows)
    actual = collect_sorted(
        JaccardJoin.of(docs).components(), "doc_id", "n_shingles", "component_id"
    )
    assert actual == sort_rows(brute_force(rows))
    assert {
        (2, 80, 1),
        (3, 79, 3),
        (5, 1, 4),
        (8, 1, 8),
        (None, 1, 9),
        (-4, 0, -4),
    } < set(actual)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [None, -5, -4, -3, -2, -1, 1, 3, 4, 6, 7, 8, 9, 10**15, 10**15]
    assert [
        doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")
    ] == expected_ids


def test_large_component_is_merged_without_verifying_all_pairs(spark, monkeypatch):
    verified_pairs = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, pairs):
        verified_pairs.extend(collect_sorted(pairs))
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    rows = [
        (i, replace_random_words(generate_text("template", 300), i, 1 + i % 3))
        for i in range(1500)
    ]
    components = JaccardJoin.of(documents(spark, rows)).components()
    assert collect_sorted(components.groupBy("component_id").count()) == [(0, 1500)]
    assert len(verified_pairs) == len(set(verified_pairs)) < 20 * len(rows)


@pytest.mark.parametrize("hot_count", [0, 150])
def test_counting_memory_is_bounded_when_all_shingles_in_bucket_are_shared(hot_count):
    num_sets = 10_000
    common_shingles = np.random.default_rng(1).integers(-(2**63), 2**63, 300)
    sizes = np.full(num_sets, len(common_shingles), np.int32)
    digests = np.arange(num_sets)
    columns = {
        "digests": digests,
        "sizes": sizes,
        "counts": sizes,
        "shingles": np.tile(common_shingles, num_sets),
    }
    blocks = pa.table({name: [values.tobytes()] for name, values in columns.items()})
    hot_shingles = pa.table(
        {
            "shingle": common_shingles[:hot_count],
            "frequency": np.full(hot_count, num_sets),
        }
    )

    shared_counts = np.zeros(num_sets)
    tracemalloc.start()
    for runs in find_shared_runs(
        blocks, hot_shingles, CountingSettings().step_shingles
    ):
        shared_counts += np.bincount(runs["digest"], runs["weight"], num_sets)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        shared_counts == len(common_shingles)
    ).all() and peak_bytes < 3.5 * blocks.nbytes


def test_length_position_and_suffix_filters_reject_pairs_independently(spark):
    def make_posting(size, *suffix_counts):
        return (
            size,
            sum(suffix_counts),
            [*suffix_counts, *[0] * (16 - len(suffix_counts))],
        )

    cases = [
        ("hopeful", make_posting(100, 50, 45), make_posting(100, 48, 47)),
        ("length", make_posting(100, 50, 50), make_posting(79, 40, 39)),
        ("position", make_posting(100, 44, 44), make_posting(100, 50, 50)),
        ("suffix", make_posting(100, 60, 40), make_posting(100, 40, 60)),
    ]
    posting_type = "struct<size: bigint, rest: bigint, suffix: array<int>>"
    pairs = make_df(
        spark, f"name string, one {posting_type}, other {posting_type}", cases
    )
    candidate_pairs = pairs.where(
        SimilaritySettings().possible(F.col("one"), F.col("other"))
    )
    assert collect_sorted(candidate_pairs, "name") == [("hopeful",)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_has_no_links(spark, rows):
    components = JaccardJoin.of(documents(spark, rows)).components()
    assert collect_sorted(components, "doc_id", "n_shingles", "component_id") == list(
        brute_force(rows)
    )
