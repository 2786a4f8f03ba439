"""Tests for exact deduplication against a brute-force reference that groups by full text."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from panelcast.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

FIRST = generate_text(1, 900)
SECOND = generate_text(2, 900)
ROWS = [
    (1, f"{FIRST} {SECOND}"),
    (2, f"{FIRST}\n\n{SECOND}"),
    (3, f"{FIRST}\t {SECOND}"),
    (4, f"{SECOND} {FIRST}"),
    (5, f"{FIRST} {SECOND}."),
    (6, "é é"),
    (7, "é é"),
    (8, "É É"),
    (9, "a text without an id"),
    *((100 + i, "a third of the rows") for i in range(10)),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest


def test_duplicate_groups_match_brute_force_on_edge_cases(spark):
    result_df = find_exact_duplicates(documents(spark, ROWS + EDGE_CASE_ROWS)).drop(
        "text_key"
    )
    assert collect_sorted(result_df) == sort_rows(brute_force(ROWS + EDGE_CASE_ROWS))


def test_fingerprint_collisions_do_not_merge_distinct_chunks(spark):
    result_df = find_exact_duplicates(
        documents(spark, ROWS), Chunker(64, fingerprint_bits=1)
    ).drop("text_key")
    assert collect_sorted(result_df) == sort_rows(brute_force(ROWS))


def test_chunk_boundaries_depend_on_content_not_offset():
    content = generate_text(3, 5000).encode()
    chunker = Chunker(256)
    chunks, shifted_chunks, uniform_chunks = chunker.cut(
        [content, b"new start" + content, b"a" * 5000]
    )
    assert (
        b"".join(chunks) == content and chunker.cut([b"", b"x", content])[-1] == chunks
    )
    assert len(chunks) > 50 and len(set(chunks) - set(shifted_chunks)) <= 2
    assert max(map(len, uniform_chunks)) <= 8 * 256


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs_df = documents(spark, ROWS + EDGE_CASE_ROWS)
    docs_df = docs_df.union(docs_df.where("doc_id = 6").withColumn("lang", F.lit(None)))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(
        collect_sorted(deduped_df)
    ) <= set(collect_sorted(docs_df))
    expected = [row[:1] for row in brute_force(ROWS + EDGE_CASE_ROWS) if row[3]]
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(expected)


def test_empty_input_has_no_duplicates(spark):
    assert collect_sorted(find_exact_duplicates(documents(spark, []))) == []
