"""Tests comparing ball k-means and product quantization codes with a brute-force reference."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.ball_kmeans import reassign
from panelcast.llm.documents import EMBEDDINGS
from panelcast.llm.vector_codes import (
    Codebooks,
    QuantizationSettings,
    compress_vectors,
    encode_vectors,
)
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpora import sort_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_codes(rows, config=QuantizationSettings()):
    """Return each row's (ID, code, error) and the codebooks, using Lloyd's algorithm on Python integers."""
    sub_dim = math.ceil(max(len(vector) for _, vector in rows) / config.parts)

    def to_subvectors(vector):
        point = [math.floor(config.scale * value) for value in vector] + [
            0
        ] * sub_dim * config.parts
        return [
            point[subspace * sub_dim : (subspace + 1) * sub_dim]
            for subspace in range(config.parts)
        ]

    def find_nearest(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, c)), i)
            for i, c in enumerate(codebook)
        )

    rows = [(vec_id, to_subvectors(vector)) for vec_id, vector in rows]
    seeds = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))[
        : config.entries
    ]
    codebooks = [
        [subvectors[subspace] for _, subvectors in seeds]
        for subspace in range(config.parts)
    ]
    for subspace, codebook in list(enumerate(codebooks)) * config.rounds:
        clusters = {}
        for _, subvectors in rows:
            clusters.setdefault(
                find_nearest(subvectors[subspace], codebook)[1], []
            ).append(subvectors[subspace])
        for i, subvectors in clusters.items():
            codebook[i] = [
                sum(column) // len(subvectors) for column in zip(*subvectors)
            ]
    encoded = [
        (vec_id, *zip(*map(find_nearest, subvectors, codebooks)))
        for vec_id, subvectors in rows
    ]
    return [
        (vec_id, bytes(code), sum(errors)) for vec_id, errors, code in encoded
    ], codebooks


def assert_matches_reference(df, config=QuantizationSettings(), valid_rows=None):
    codes, codebooks = compress_vectors(df, config)
    expected, expected_codebooks = reference_codes(valid_rows or df.collect(), config)
    assert (
        collect_sorted(codes) == sort_rows(expected)
        and codebooks.entries.tolist() == expected_codebooks
    )


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 6), st.integers(1, 9))
def test_reassign_finds_nearest_centroid_with_ties(seed, max_abs, num_centroids):
    rng = np.random.default_rng(seed)
    points, codebook = (
        rng.integers(-max_abs, max_abs, (count, 2)) for count in (60, num_centroids)
    )
    assignment = reassign(points, codebook, rng.integers(0, num_centroids, 60))
    distances = np.square(points[:, None] - codebook).sum(axis=2)
    assert (assignment.entries == distances.argmin(axis=1)).all()
    assert (assignment.errors == distances.min(axis=1)).all()


def test_stable_region_skips_neighbours_and_annulus_checks_only_closer_ones():
    codebook = np.array([[0], [10], [-30], [1000]])
    for point, num_checked, centroid_id in [
        (4, 0, 0),
        (5, 1, 0),
        (6, 1, 1),
        (-14, 1, 0),
        (-16, 2, 2),
    ]:
        assignment = reassign(np.array([[point]]), codebook, np.array([0]))
        assert (assignment.distances_taken - 1, assignment.entries[0]) == (
            num_checked,
            centroid_id,
        )


def test_sample_codes_match_reference(spark, sample_dir):
    rows = collect_sorted(
        EMBEDDINGS.load(spark, sample_dir), "vec_id", "embedding", "label"
    )
    codes, codebooks = reference_codes([row[:2] for row in rows])
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = dict.fromkeys((label for *_, label in rows), 0)
    for (*_, label), (*_, error) in zip(rows, codes):
        error_by_label[label] += error
    assert collect_sorted(queries.embedding_codes(spark, sample_dir)) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for (vec_id, code, error), (*_, label) in zip(codes, rows)
    ]


def test_label_error_groups_null_labels_together(spark, tmp_path):
    rows = [(i, [i * i / 4096] * 8, None if i % 2 else 7) for i in range(40)]
    make_df(spark, f"{VECTOR_SCHEMA}, label int", rows).write.parquet(
        EMBEDDINGS.path(str(tmp_path))
    )
    actual = collect_sorted(
        queries.embedding_codes(spark, str(tmp_path)), "vec_id", "error", "label_error"
    )
    for group in (actual[::2], actual[1::2]):
        assert (
            {total for *_, total in group}
            == {sum(error for _, error, _ in group)}
            != {0}
        )


def test_matches_reference_with_duplicates_and_multiple_partitions(spark):
    vectors = np.random.default_rng(1).integers(-3, 3, (300, 6)) / 4
    vectors[::3] = vectors[0]
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())).repartition(7)
    assert_matches_reference(
        df, QuantizationSettings(parts=3, entries=9, rounds=3, scale=4)
    )


def test_drops_invalid_vectors_and_pads_short_ones(spark):
    valid_rows = [
        (3, [0.5, -0.25, 1.0]),
        (3, [0.5, -0.25, 1.0]),
        (3, [-1.0]),
        (None, [2.0, 2.0]),
    ]
    valid_rows += [(1, []), (2, [0.0, -0.0, 0.0]), (None, [-0.125, 0.0, 3.0])]
    invalid_rows = enumerate(
        [None, [1.0, None], [math.nan], [1.0, -math.inf] * 9], start=-9
    )
    conflicting_cols = {
        name: F.lit("x") for name in ("row", "point", "code", "error", "tally", "a.b")
    }
    df = make_df(spark, VECTOR_SCHEMA, [*valid_rows, *invalid_rows]).withColumns(
        conflicting_cols
    )
    assert_matches_reference(
        df, QuantizationSettings(parts=2, entries=3, rounds=1), valid_rows
    )

    codes, codebooks = compress_vectors(
        df, QuantizationSettings(rounds=0), carry=list(conflicting_cols)
    )
    assert codes.columns == ["vec_id", "row", "point", "tally", "a.b", "code", "error"]
    assert (
        codebooks.entries.shape == (8, 7, 1)
        and collect_sorted(codes, "error") == [(0,)] * 7
    )


def test_distances_beyond_64_bits_are_compared_exactly(spark):
    rows = enumerate([[2.0**40], [1.0], [2.0**40 + 2**17], [3.0]])
    df = make_df(spark, VECTOR_SCHEMA, rows)
    config = QuantizationSettings(parts=1, entries=2, rounds=1)
    assert_matches_reference(df, config)
    codes, _ = compress_vectors(df, QuantizationSettings(parts=1, entries=1, rounds=0))
    assert collect_sorted(codes, "vec_id", "error") == [
        (0, 0),
        (1, None),
        (2, 2**58),
        (3, None),
    ]


def test_reported_error_matches_reconstruction_error(spark):
    vectors = np.random.default_rng(2).integers(-64, 64, (200, 8)) / 64
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    config = QuantizationSettings(parts=2, entries=130, rounds=1, scale=64)
    codes, codebooks = compress_vectors(df, config)
    _, errors, decoded = zip(
        *collect_sorted(codes, "vec_id", "error", codebooks.decode(F.col("code")))
    )
    assert np.square(64 * (vectors - decoded)).sum(axis=1).tolist() == list(errors)


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, [])], [(1, bytes(8), 0)])])
def test_empty_input_or_empty_vectors_produce_empty_codebooks(spark, rows, expected):
    codes, codebooks = compress_vectors(
        make_df(spark, VECTOR_SCHEMA, rows), QuantizationSettings(rounds=1)
    )
    assert (
        collect_sorted(codes) == expected
        and codebooks.sha256() == hashlib.sha256().hexdigest()
    )


def test_saved_codebooks_reproduce_training_codes_and_encode_new_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    path = str(tmp_path / "codebooks.json")
    train_df = make_df(
        spark, VECTOR_SCHEMA, enumerate(rng.normal(size=(200, 6)).tolist())
    )
    codes, fitted = compress_vectors(
        train_df, QuantizationSettings(parts=2, entries=5, rounds=2, scale=100)
    )
    fitted.save(spark, path)
    codebooks = Codebooks.load(spark, path)
    assert collect_sorted(encode_vectors(train_df, codebooks)) == collect_sorted(codes)

    valid_rows = [
        (1, [3.0, -2.5, 0.25, 9.0, 1.0, -1.0]),
        (2, [0.5]),
        (2, [0.5]),
        (None, []),
    ]
    invalid_rows = [(3, None), (4, [1.0, None]), (5, [math.inf])]
    new_df = make_df(spark, VECTOR_SCHEMA, valid_rows + invalid_rows).withColumn(
        "code", F.lit("clashes")
    )
    expected = []
    for vec_id, vector in valid_rows:
        subvectors = np.floor(100 * np.r_[vector, np.zeros(6)][:6]).reshape(2, 1, 3)
        distances = np.square(subvectors - codebooks.entries).sum(axis=2)
        expected.append(
            (vec_id, bytes(distances.argmin(1).tolist()), int(distances.min(1).sum()))
        )
    assert collect_sorted(
        encode_vectors(new_df, codebooks, carry=["code"])
    ) == sort_rows(expected)
    assert encode_vectors(new_df.limit(0), codebooks).isEmpty()


def test_encodes_outliers_exactly_and_rejects_incompatible_codebooks(spark):
    codebooks = Codebooks(np.array([[[0], [1], [-1]]]), scale=1)
    outliers_df = make_df(spark, VECTOR_SCHEMA, [(1, [2.0**40]), (2, [-(2.0**40)])])
    assert collect_sorted(encode_vectors(outliers_df, codebooks)) == [
        (1, b"\x01", None),
        (2, b"\x02", None),
    ]
    with pytest.raises(ValueError, match="has 2 components"):
        encode_vectors(make_df(spark, VECTOR_SCHEMA, [(1, [0.0, 0.0])]), codebooks)
    with pytest.raises(ValueError, match="no entries"):
        encode_vectors(outliers_df, Codebooks(np.zeros((8, 0, 0), np.int64), scale=1))
