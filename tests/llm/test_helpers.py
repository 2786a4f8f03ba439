"""Tests for the array, cache, join and graph helpers shared by several operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import arrays
from panelcast.llm.components import find_component_roots
from panelcast.llm.documents import filter_by_decisions, text_key
from panelcast.llm.memo import ID_LIST_TYPE, PieceCache
from panelcast.llm.packed_integers import pack, unpack
from panelcast.llm.tasks import BATCH_BYTES_SETTING, SLICE_BYTES, map_batches, slices
from panelcast.operators.skew import MAX_BROADCAST_SETTING
from panelcast.sources.scratch import materialize_parquet
from tests.builders import make_df
from tests.comparison import collect_sorted


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=30), min_size=1))
def test_span_hashes_match_iff_bytes_are_equal(texts):
    data, offsets = arrays.flatten_column(
        pa.array(["skipped", *texts]).slice(1), np.uint8
    )
    hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(texts)) == len(set(hashes)) == len(set(zip(texts, hashes)))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**64 - 1)), max_size=3))
def test_packed_integers_round_trip(columns):
    unpacked = unpack(pack(*(np.array(values, np.uint64) for values in columns)))
    assert [values.tolist() for values in unpacked] == columns


def test_slices_preserve_rows_and_limit_text_size():
    texts = ["x" * size for size in (0, 3, 50, 1, 4, 4, 4, 0, 9)]
    batches = [
        pa.record_batch({"text": pa.array(part, pa.string())}) for part in (texts, [])
    ]
    parts = [batch["text"].to_pylist() for batch in slices(batches, slice_bytes=10)]
    assert sum(parts, []) == texts
    assert all(len("".join(part[:-1])) < 10 for part in parts)


def test_full_cache_evicts_rare_pieces_without_changing_results():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(map(list, pieces.to_pylist()), ID_LIST_TYPE)

    cache = PieceCache(encode, max_bytes=400)
    for i in range(100):
        pieces = [b"rare %d" % (i % 50), b"common", b""]
        assert cache.ids_of(pa.array(pieces)).to_pylist() == list(map(list, pieces))
    assert (cache_misses.count(b"common"), cache_misses.count(b"rare 20")) == (1, 2)


@pytest.mark.parametrize("once", [False, True])
def test_documents_and_decisions_are_each_shuffled_once(spark, configure, capsys, once):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(MAX_BROADCAST_SETTING, "0")
    docs_df = materialize_parquet(
        make_df(spark, "doc_id bigint, text string", [(1, "a"), (1, "a"), (2, "b")]),
        "d",
    )
    decisions_df = materialize_parquet(
        docs_df.select("doc_id", text_key(), F.expr("doc_id = 1 AS kept")), "d"
    )
    filtered_df = filter_by_decisions(docs_df, decisions_df, once)
    filtered_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert collect_sorted(filtered_df) == [(1, "a")] * (1 if once else 2)


@pytest.mark.parametrize("copies, shuffles", [(1, 0), (3, 1)])
def test_only_duplicates_are_shuffled_when_few_rows_are_dropped(
    spark, capsys, copies, shuffles
):
    rows = [(None, "a")] * copies + [(2, "b"), (2, "c"), (3, None)]
    docs_df = materialize_parquet(
        make_df(spark, "doc_id bigint, text string", rows), "d"
    )
    filtered_df = filter_by_decisions(
        docs_df,
        docs_df.select("*", text_key(), F.expr("NOT text <=> 'b' AS kept")),
        True,
    )
    filtered_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles
    assert collect_sorted(filtered_df) == [(None, "a"), (2, "c"), (3, None)]


@pytest.mark.parametrize("links", [[], [(3, 3)]])
def test_empty_graph_or_self_loop_yields_no_roots(spark, links):
    assert (
        collect_sorted(
            find_component_roots(make_df(spark, "a bigint, b bigint", links))
        )
        == []
    )


def test_component_root_is_min_node_for_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 900))]
    roots_df = find_component_roots(make_df(spark, "a bigint, b bigint", edges))
    assert dict(collect_sorted(roots_df)) == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys(range(101, 900), 100),
    }


def test_map_batches_uses_small_batches_unless_size_is_configured(spark, configure):
    texts_df = spark.range(8, numPartitions=1).select(
        F.repeat(F.lit("a"), SLICE_BYTES).alias("text")
    )

    def count_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    assert collect_sorted(map_batches(texts_df, count_rows, "n long")) == [(2,)] * 4
    configure(BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))
    assert collect_sorted(map_batches(texts_df, count_rows, "n long")) == [(4,)] * 2
