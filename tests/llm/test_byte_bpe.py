"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import pickle
import sys
from itertools import batched, chain
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from panelcast.llm.perfect_hash import PerfectHash
from panelcast.llm.tokenizing import tokenizer_file
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows

CHARACTERS = st.characters(exclude_categories=["Cs"])
TEXTS = st.text(st.sampled_from(" \n\t\x1c\x85 'sltae1.-") | CHARACTERS, max_size=60)


@pytest.fixture(scope="module")
def codecs():
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec.from_file(path), reference


@settings(deadline=None, database=None)
@given(st.sets(st.binary(max_size=12), min_size=1), st.sets(st.binary(max_size=12)))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, other_keys):
    table = PerfectHash.of(pa.array(list(keys)))
    assert sorted(table.slots(pa.array(list(keys)))) == list(range(len(keys)))
    assert (table.slots(pa.array(list(other_keys - keys), pa.binary())) == -1).all()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    codec, reference = codecs
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode_ordinary_batch(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_all_unicode_letters_and_digits(codecs):
    codec, reference = codecs
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    # The suffix "'s" is one token after a letter or digit, but a symbol consumes the apostrophe.
    words = [
        f"{character}'s" for character in regex.findall(r"[\p{L}\p{N}]", all_chars)
    ]
    texts = [" ".join(batch) for batch in batched(words, 16)]
    ids = pickle.loads(pickle.dumps(codec)).encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, actual in zip(texts, ids)
        if actual != reference.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("piece", ["a" * 5001, "ab" * 3000, "=" * 4097, "é" * 999])
def test_long_runs_merge_left_to_right(codecs, piece):
    codec, reference = codecs
    assert codec.merge(piece.encode()) == reference.encode_ordinary(piece)


def test_encode_documents_handles_edge_cases(spark, codecs):
    codec, reference = codecs
    encoded_df = encode_documents(documents(spark, EDGE_CASE_ROWS), codec, decode=True)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, reference.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert collect_sorted(encoded_df) == sort_rows(expected)
    assert collect_sorted(encode_documents(documents(spark, []), codec)) == []


def test_lists_with_unknown_ids_decode_to_null(spark, codecs):
    codec, reference = codecs
    id_lists = [reference.encode_ordinary("fine"), [], None, [1, None], [-1], [50256]]
    decoded_df = decode_documents(
        make_df(spark, "no int, ids array<int>", enumerate(id_lists)), codec
    )
    assert [row[-1] for row in collect_sorted(decoded_df)] == [
        b"fine",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_decode_overwrites_existing_column_and_handles_empty_input(spark, codecs):
    codec, reference = codecs
    df = make_df(
        spark, "decoded int, ids array<int>", [(7, reference.encode_ordinary("é"))] * 2
    )
    assert (
        collect_sorted(decode_documents(df, codec), "decoded") == [("é".encode(),)] * 2
    )
    assert collect_sorted(decode_documents(df.limit(0), codec)) == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
