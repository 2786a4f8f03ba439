"""Tests for per-word against whole-text tokenization, and for packing against a reference best fit."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack_pieces,
)
from panelcast.llm.tokenizing import ID_TYPE, DocumentEncoder, tokenizer_file
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [*"  \n\n\t\r\x85  ́.,,'stleAΣİéß漢1!", "<|endoftext|>", "'ll"]
EDGE_CASE_FRAGMENTS += [
    "J\N{COMBINING CARON}",
    "=\N{COMBINING LONG SOLIDUS OVERLAY}",
    "'S",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def encoders():
    names = BYTE_BPE, WORD_BPE
    return {
        name: DocumentEncoder.from_file(tokenizer_file(name), end_id=0)
        for name in names
    }


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def reference_best_fit(lengths, capacity):
    """Return the sorted free space per sequence after best-fit packing with a linear scan per piece."""
    free_spaces = []
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=None)
        if space is not None:
            free_spaces.remove(space)
        free_spaces.append((space or capacity) - length)
    return sorted(free_spaces)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_tokenization_matches_whole_text_tokenization(
    encoders, library_ids, name, texts
):
    assert encode(encoders[name], texts) == [
        [*library_ids(name, text), 0] for text in texts
    ]


def test_falls_back_to_whole_text_when_tokenizer_crosses_word_boundaries(encoders):
    definition = json.loads(encoders[BYTE_BPE].definition)
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    expected = Tokenizer.from_str(json.dumps(definition)).encode(
        "a b a", add_special_tokens=False
    )
    assert encode(DocumentEncoder(json.dumps(definition), 7), ["", "a b a", ""]) == [
        [7],
        [*expected.ids, 7],
        [7],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 17, 31]))
def test_segment_tree_packing_matches_reference_best_fit(lengths, capacity):
    sequence_lengths = {}
    for length, (sequence_id, offset) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert sorted(
        capacity - used for used in sequence_lengths.values()
    ) == reference_best_fit(lengths, capacity)


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, encoders, library_ids
):
    rows = EDGE_CASE_ROWS + [(i, generate_text(i, 40 * i)) for i in range(1, 60)]
    rows += [(100 + extra, " the" * (2047 + extra)) for extra in (0, 1, 2048)]
    pieces = chunk_documents(documents(spark, rows), encoders[BYTE_BPE])
    packed = pack_pieces(
        pieces.withColumns({"offset": F.lit("old"), "row_no": F.lit("mine")})
    )
    assert packed.columns == [*pieces.columns, "row_no", "sequence_id", "offset"]

    sequences = dict(collect_sorted(assemble_sequences(packed), "sequence_id", "ids"))
    actual = [
        (
            doc_id,
            piece,
            start,
            np.frombuffer(sequences[sequence_id], ID_TYPE, length, 4 * offset).tolist(),
        )
        for doc_id, piece, start, length, *_, sequence_id, offset in packed.drop(
            "ids"
        ).collect()
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*library_ids(BYTE_BPE, text), 0]
        boundaries = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        expected += [
            (doc_id, i, a, ids[a:b])
            for i, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert sort_rows(actual) == sort_rows(expected)
    lengths = sorted((len(row[-1]) for row in expected), reverse=True)
    free_spaces = sorted(2048 - len(ids) // 4 for ids in sequences.values())
    assert free_spaces == reference_best_fit(lengths, 2048)


def test_pooled_packing_has_high_utilization_when_a_third_of_rows_are_duplicates(spark):
    rng = random.Random(3)
    rows = [(i, 0, min(100, 1 + int(rng.expovariate(1 / 25)))) for i in range(6000)]
    rows += [(7, 0, 30)] * 3000
    packed = pack_pieces(
        make_df(spark, "doc_id long, piece int, length long", rows), 100, 2000
    )
    stats_df = packed.groupBy("sequence_id").agg(
        F.sum("length"), F.max(F.expr("offset + length"))
    )
    sequence_stats = [(total, end) for _, total, end in stats_df.collect()]
    assert all(total == end <= 100 for total, end in sequence_stats)
    assert (
        sum(total for total, _ in sequence_stats)
        == sum(row[2] for row in rows)
        > 98 * len(sequence_stats)
    )


def test_packing_is_independent_of_partitioning(spark):
    rng = random.Random(4)
    rows = [(i % 500, 0, rng.randint(1, 90), i % 3) for i in range(1500)]
    df = make_df(
        spark, "doc_id long, piece int, length long, tag int", rows + rows[:1] * 700
    )
    first, second = (
        collect_sorted(pack_pieces(df.repartition(n), 100, 600)) for n in (3, 4)
    )
    assert first == second and len(first) == 2200


def test_empty_input_returns_no_sequences(spark, encoders):
    assert (
        collect_sorted(
            pack_pieces(chunk_documents(documents(spark, []), encoders[BYTE_BPE]))
        )
        == []
    )
