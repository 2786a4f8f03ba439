"""Tests for branch-and-bound collocation mining against a brute-force reference."""

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from panelcast.llm import collocations, definitions, phrase_counts, queries
from panelcast.llm.collocations import (
    MiningSettings,
    compute_split_score,
    mine_collocations,
)
from panelcast.llm.documents import DOCUMENTS
from tests.builders import make_df
from tests.comparison import assert_same_table, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

TEXT_SCHEMA = "lang string, text string"


def reference_collocations(rows, settings):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            totals[lang] += len(words)
            for size in range(1, settings.max_words + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(size)))
                )
    frequent = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= settings.min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in frequent.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if count >= counts[lang, words[start:end]]
    }

    candidates_by_lang = {}
    for lang, words in frequent.keys() - subsumed:
        count, total, splits = counts[lang, words], totals[lang], []
        for k in range(1, len(words)):
            left = counts[lang, words[:k]]
            right = counts[lang, words[k:]]
            splits.append((1000 * count * total // (left * right), k, left, right))
        score, _, left, right = min(splits)
        candidates_by_lang.setdefault(lang, []).append(
            (-score, -count, b" ".join(words), left, right, total)
        )
    return [
        (lang, rank, phrase.decode(), -count, *other_counts, -score)
        for lang, candidates in sorted(candidates_by_lang.items())
        for rank, (score, count, phrase, *other_counts) in enumerate(
            sorted(candidates), start=1
        )
        if rank <= settings.per_language
    ]


def assert_matches_reference(docs_df, settings):
    actual = collect_sorted(mine_collocations(docs_df, settings))
    assert actual == reference_collocations(
        docs_df.select("lang", "text").collect(), settings
    )
    return actual


@pytest.fixture(scope="module")
def idioms(spark):
    """Build synthetic text in three languages with fixed phrases of two to seven words inserted."""
    rng = random.Random(4)
    phrases = [
        " ".join(f"w{i}{position}" for position in range(2 + i % 6)) for i in range(12)
    ]
    phrases += ["ka Émile", "É lo", "w00 ka", "la la la la", "ka w10 w11 w12 lo"]

    def make_text(seed):
        parts = [
            generate_text((seed, k), 4) if k % 3 else rng.choice(phrases)
            for k in range(24)
        ]
        return "".join(part + rng.choice("     \t.,;:!?\n\v\f\r") for part in parts)

    rows = [
        (rng.choice(["en", "en", "de", None, "und"]), make_text(i)) for i in range(150)
    ]
    return make_df(spark, TEXT_SCHEMA, rows).repartition(4)


def test_finds_all_phrases_with_saturated_filter(idioms):
    actual = assert_matches_reference(
        idioms, MiningSettings(min_count=4, filter_bytes=64)
    )
    assert {len(row[2].split()) for row in actual} == {2, 3, 4, 5}


def test_prunes_branches_below_score_threshold(idioms, monkeypatch):
    original_explore = collocations._explore
    expanded_roots = []

    def explore_spy(corpus, roots, max_words):
        expanded_roots.extend(
            collect_sorted(roots.join(corpus.words.select("id", "word"), "id"), "word")
        )
        return original_explore(corpus, roots, max_words)

    monkeypatch.setattr(collocations, "_explore", explore_spy)
    assert (
        len(
            assert_matches_reference(
                idioms, MiningSettings(min_count=4, per_language=5, first_wave=3)
            )
        )
        == 15
    )
    assert ("w30",) in expanded_roots and ("ka",) not in expanded_roots


def test_expands_branch_whose_upper_bound_equals_threshold(spark):
    texts = ["rare x"] * 2 + ["x"] * 4 + ["often y"] * 6
    settings = MiningSettings(min_count=2, max_words=2, per_language=1, first_wave=2)
    actual = assert_matches_reference(
        make_df(spark, TEXT_SCHEMA, [("en", text) for text in texts]), settings
    )
    assert actual == [("en", 1, "often y", 6, 6, 6, 20, 3333)]


def test_large_sample_matches_reference_sql(spark, large_sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(DOCUMENTS.path(large_sample_dir)).create_view(
            "documents"
        )
        expected = connection.sql(
            definitions.STRONGEST_COLLOCATIONS_SQL
        ).to_arrow_table()
    assert expected.num_rows > 1000
    assert_same_table(
        queries.strongest_collocations(spark, large_sample_dir).toArrow(), expected
    )


def test_handles_edge_cases_and_conflicting_column_names(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit(0) for name in ("words", "n", "id")}
    )
    settings = MiningSettings(min_count=2, max_words=3, per_language=40)
    assert "the same row" in [
        row[2] for row in assert_matches_reference(docs_df, settings)
    ]


def test_rehashes_word_ids_on_collision(spark, monkeypatch):
    original_word_id = phrase_counts._word_id

    def collide_on_first_seed(lang, word, seed):
        return original_word_id(lang, word if seed else F.substring(word, 1, 1), seed)

    monkeypatch.setattr(phrase_counts, "_word_id", collide_on_first_seed)
    corpus = phrase_counts.WordCorpus.of(
        make_df(spark, TEXT_SCHEMA, [("en", "ab ac ab b")]), min_count=1
    )
    assert len(set(collect_sorted(corpus.words, "id"))) == 3


def test_scores_are_exact_beyond_64_bits(spark):
    rng = random.Random(5)
    rows = [
        (a, 9 * 10**15 + a, a + 1, 3 * a - 1) for a in rng.sample(range(1, 10**15), 200)
    ]
    df = make_df(spark, "a bigint, n bigint, l bigint, r bigint", rows)
    scores = collect_sorted(df, "a", compute_split_score(*map(F.col, df.columns)))
    assert scores == sorted(
        (a, 1000 * a * n // (left * right)) for a, n, left, right in rows
    )


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, " ,")], [("en", "one. one. one")]]
)
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    result_df = mine_collocations(
        make_df(spark, TEXT_SCHEMA, rows), MiningSettings(min_count=2)
    )
    assert (
        collect_sorted(result_df) == []
        and result_df.columns == "lang rank phrase a l r n score".split()
    )
