"""Tests for the named corpus queries and the pipeline, using sample tables and synthetic cases."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import definitions, queries
from panelcast.llm.documents import DOCUMENTS, EMBEDDINGS, LABELS
from panelcast.llm.tokenizing import ID_TYPE
from panelcast.sources.scratch import materialize_parquet
from tests.builders import make_arrow_table, save
from tests.comparison import assert_same_table, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, ID_TYPE).tobytes())


def write_corpus(spark, corpus_dir, rows, trusted=()):
    documents(spark, rows).write.parquet(DOCUMENTS.path(str(corpus_dir)))
    labels = [(doc_id, 1, 0) for doc_id in trusted]
    save(
        make_arrow_table("doc_id bigint, quality int, toxic int", labels),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, definitions.EXACT_DUPLICATES_SQL),
        (queries.near_copy_components, definitions.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_detection_matches_reference_sql_on_sample(
    spark, sample_dir, query, sql
):
    with duckdb.connect() as connection:
        connection.read_parquet(DOCUMENTS.path(sample_dir)).create_view("documents")
        assert_same_table(
            query(spark, sample_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )


def test_embedding_search_has_high_recall_on_sample(spark, sample_dir):
    rows = collect_sorted(EMBEDDINGS.load(spark, sample_dir), "vec_id", "embedding")
    ids, vectors = map(np.array, zip(*rows))
    scores = vectors @ vectors.T - 9 * np.eye(len(ids))
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[query], ids[row])
        for query in query_indices
        for row in scores[query].argsort()[-20:]
    }
    actual = set(
        collect_sorted(
            queries.nearest_embeddings(spark, sample_dir), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_held_out_quality_scores_agree_with_labels(spark, sample_dir):
    labels = LABELS.load(spark, sample_dir)
    labeled_scores = queries.quality_scores(spark, sample_dir).join(labels, "doc_id")
    retention_rates = dict(
        collect_sorted(
            labeled_scores.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_reports_contain_counts_and_digests_of_operator_output(
    spark, tmp_path, library_ids
):
    # The credential is fake test data.
    text = f"é token={'0a1b' * 8} q7Zt3VbX9kLm2WcR8yHn5JdF"
    corpus_dir = write_corpus(spark, tmp_path, [(1, text), (2, None)])
    byte_bpe_ids = library_ids("byte_bpe_50k.json", text)
    word_bpe_ids = library_ids("word_bpe_49k.json", text)

    assert collect_sorted(queries.secret_spans(spark, corpus_dir)) == [
        (
            1,
            1,
            0,
            1,
            sha256("assign:2:40,hex:8:40"),
            "assign:2:40,hex:8:40,entropy_base64:41:65",
        ),
        (2, 0, 0, 0, sha256(""), ""),
    ]
    assert collect_sorted(queries.byte_bpe_round_trip(spark, corpus_dir)) == [
        (1, len(byte_bpe_ids), sha256(" ".join(map(str, byte_bpe_ids))), sha256(text)),
        (2, 0, sha256(""), sha256("")),
    ]
    assert collect_sorted(queries.packed_pieces(spark, corpus_dir)) == [
        (1, 0, 0, len(byte_bpe_ids) + 1, crc32([*byte_bpe_ids, 0]), 0, 0),
        (2, 0, 0, 1, crc32([0]), 0, len(byte_bpe_ids) + 1),
    ]
    assert collect_sorted(queries.token_file_round_trip(spark, corpus_dir)) == [
        (1, 0, len(word_bpe_ids) + 1, crc32([*word_bpe_ids, 1])),
        (2, len(word_bpe_ids) + 1, 1, crc32([1])),
    ]
    assert collect_sorted(
        queries.document_shards(spark, corpus_dir), "doc_id", "size", "text_crc32"
    ) == [
        (1, len(text) + 9, zlib.crc32(text.encode())),
        (2, 8, 0),
    ]


def test_each_stage_removes_its_injected_bad_records(spark, tmp_path, library_ids):
    clean_rows = [(i, generate_text(i, 200)) for i in range(100)]
    # The spam text and the credential are fake test data.
    injected_rows = [
        (200, "BUY!! NOW!! $$$ " * 40),
        (201, clean_rows[1][1] + "\n"),
        (202, replace_random_words(clean_rows[2][1], 1, 2)),
        (203, generate_text(203, 200) + " password=hunter2hunter2"),
        (None, generate_text("no id", 200)),
        clean_rows[3],
        *EDGE_CASE_ROWS[:4],
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, clean_rows + injected_rows, trusted=range(80)
    )

    docs, removed_ids = DOCUMENTS.load(spark, corpus_dir), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_parquet(stage(spark, docs, corpus_dir), name)
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted(docs.exceptAll(output_df), "doc_id")
            ]
        )
        docs = output_df
    # The cutoff is a quantile of the trusted scores, so clean texts above it are dropped too.
    false_positives = [doc_id for doc_id in removed_ids[0] if doc_id in range(100)]
    assert (
        removed_ids == [[-5, -4, -3, *false_positives, 200], [1, 3], [202], [203]]
        and len(false_positives) <= 2
    )

    texts = dict(collect_sorted(docs, "doc_id", "text"))
    assert texts[203] == generate_text(203, 200) + " [REDACTED]"
    packed = dict.fromkeys(texts, b"")
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    for doc_id, _, ids in collect_sorted(pieces, "doc_id", "piece", "ids"):
        packed[doc_id] += ids
    for doc_id, text in texts.items():
        assert zlib.crc32(packed[doc_id]) == crc32(
            [*library_ids("byte_bpe_50k.json", text), 0]
        )


def test_pipeline_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    long_text = generate_text("long", 60_000)
    text = generate_text("repeated", 50)
    rows = [
        (None, text),
        (None, text),
        (1, None),
        (2, long_text),
        (2, long_text + " "),
        (3, " "),
    ]
    rows += [(i, generate_text(i, 30).upper()) for i in range(10, 13)]
    packed = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, trusted=[2, 10])
    )
    retained_ids = collect_sorted(
        packed.where("piece = 0 AND (doc_id IS NULL OR doc_id < 10)"), "doc_id"
    )
    assert retained_ids == [(None,), (2,)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert packed.count() == 0 and {"doc_id", "ids", "sequence_id", "offset"} < set(
        packed.columns
    )
