"""Tests for the language model against reference Kneser-Ney, and for the quality filter on corrupted text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm.kneser_ney import LanguageModel, ModelSettings
from panelcast.llm.ngram_blocks import batch_blocks
from panelcast.llm.ngrams import Ngrams, argsort_keys
from panelcast.llm.packed_integers import pack, unpack
from panelcast.llm.quality import (
    PerplexityCutoff,
    drop_low_quality,
    score_quality,
    trusted_documents,
)
from panelcast.llm.vocabulary import (
    BEGIN,
    NUM_WORD_CLASSES,
    ECHO,
    END,
    FIRST_WORD_ID,
    Vocabulary,
)
from panelcast.operators.skew import MAX_BROADCAST_SETTING
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
# Lenient enough to keep every clean document, even with only a few dozen trusted texts.
WIDE_TOLERANCE_CUTOFF = PerplexityCutoff(quantile=0.7, tolerance=10)
EMPTY_VOCABULARY = Vocabulary(np.zeros(0, np.int64))


def ngram_tuples(text, order):
    ids, _ = EMPTY_VOCABULARY.ngrams(pa.array([text]), order)
    return list(map(tuple, ids[::-1].T.tolist()))


def class_of(word):
    return EMPTY_VOCABULARY.classes(np.array([word], np.uint64))[0]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, ngrams, prior):
        self.prior = prior
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngrams)
        for order in range(len(ngrams[0]), 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2] or 1)
            estimates = [
                k - (k + 1) * y * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[k] and n[k + 1]
            ]
            is_valid = len(estimates) == 3 and min(estimates) > 0
            self.discounts[order - 1] = [0, *(estimates if is_valid else [0.5, 1, 1.5])]
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word) if context else self.prior(word)
        )
        if context not in self.followers:
            return lower_order_prob
        word_counts = self.followers[context]
        discounts = self.discounts[len(context)]
        backoff_mass = sum(discounts[min(n, 3)] for n in word_counts.values())
        count = word_counts.get(word, 0)
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(word_counts.values())


def make_reference_perplexity_scorer(train_texts, settings):
    """Fit the reference model on the training texts and return a function that computes a text's perplexity."""
    ngrams = [
        ngram for text in train_texts for ngram in ngram_tuples(text, settings.order)
    ]
    words = {ngram[-1] for ngram in ngrams} - {END, ECHO}
    assert len(words) == len(set(" ".join(train_texts).split()))
    class_counts = Counter(map(class_of, words))

    def prior(word):
        word_class = word if word < NUM_WORD_CLASSES else class_of(word)
        class_size = (
            class_counts[word_class] + settings.words_per_class
            if word_class > ECHO
            else 1
        )
        return (
            (class_counts[word_class] + 1)
            / (len(words) + NUM_WORD_CLASSES - 1)
            / class_size
        )

    reference_model = ReferenceKneserNeyModel(ngrams, prior)
    unseen_counts = dict.fromkeys(
        range(ECHO + 1, NUM_WORD_CLASSES), settings.words_per_class
    )
    words_per_id = dict.fromkeys([END, ECHO, *words], 1) | unseen_counts
    total_prob = sum(
        n * reference_model.probability(ngrams[9][:-1], word)
        for word, n in words_per_id.items()
    )
    assert total_prob == pytest.approx(1)

    def perplexity(text):
        neg_log_probs = [
            math.log(settings.words_per_class if word == ECHO else 1)
            - math.log(reference_model.probability(tuple(context), word))
            for *context, word in ngram_tuples(text, settings.order)
        ]
        return math.exp(np.mean(neg_log_probs))

    return perplexity


@pytest.mark.parametrize("order, total_bytes", [(2, None), (3, 50 << 30), (4, None)])
def test_sharded_perplexities_match_reference(spark, order, total_bytes):
    train_texts = [generate_text(i, 150) for i in range(60)]
    eval_texts = [
        train_texts[0],
        generate_text("new", 200),
        generate_text("new", 200),
        "ka",
        "UNSEEN 123 ?! lo lo lo",
    ]
    settings = ModelSettings(order, vocabulary_size=900, cross_fit=False)
    assert len(set(" ".join(train_texts).split())) > settings.vocabulary_size
    model = LanguageModel.fit(documents(spark, enumerate(train_texts)), settings)

    perplexity = make_reference_perplexity_scorer(train_texts, settings)
    scores_df = model.perplexities(documents(spark, enumerate(eval_texts)), total_bytes)
    expected = {len(text): perplexity(text) for text in eval_texts}
    assert dict(collect_sorted(scores_df, "n_bytes", "perplexity")) == pytest.approx(
        expected, rel=1e-4
    )


def test_cross_fitted_scores_and_cutoffs_match_reference(spark):
    texts = [generate_text(i, 20 + i % 7 * 10) for i in range(160)]
    lang = F.expr("if(doc_id < 9, 'de', 'en')")
    docs = documents(spark, enumerate(texts)).withColumn("lang", lang)
    cutoff = PerplexityCutoff(quantile=0.75, short_bytes=160)
    actual = score_quality(docs, docs.where("doc_id < 100"), cutoff=cutoff).toPandas()
    actual = actual.sort_values("doc_id").assign(
        text=texts, fold=lambda pdf: pdf.text_key % 2
    )

    is_trusted = actual.doc_id < 100
    is_short = actual.text.str.len() < 160
    out_of_fold_scorers = [
        make_reference_perplexity_scorer(
            list(actual.text[is_trusted & (actual.fold != fold)]), ModelSettings()
        )
        for fold in (0, 1)
    ]
    expected_scores = np.array(
        [out_of_fold_scorers[row.fold](row.text) for row in actual.itertuples()]
    )
    np.testing.assert_allclose(actual.perplexity, expected_scores, rtol=1e-4)
    for (lang, short), group in actual.groupby(["lang", is_short]):
        baseline_mask = is_trusted & (actual.lang == lang)
        baseline_mask = (
            group_mask
            if (group_mask := baseline_mask & (is_short == short)).sum() >= 4
            else baseline_mask
        )
        expected_cutoff = np.exp(
            np.quantile(np.log(expected_scores[baseline_mask]), 0.75)
        )
        np.testing.assert_allclose(group.max_perplexity, expected_cutoff, rtol=2e-3)
    assert (actual.kept == (actual.perplexity <= actual.max_perplexity)).all()
    assert actual.max_perplexity.nunique() == 4


def test_multi_hop_routing_and_batched_scoring_preserve_scores(spark):
    docs = documents(
        spark, [(i, generate_text(i % 50, 150).replace(" ", ", ")) for i in range(60)]
    )
    direct, multi_hop = (
        LanguageModel.fit(docs, shard_bytes=2000, fan_out=n) for n in (64, 3)
    )
    assert (direct.layout.strides(), multi_hop.layout.strides()) == ([1], [9, 3, 1])
    assert collect_sorted(multi_hop.perplexities(docs, 1 << 30)) == collect_sorted(
        direct.perplexities(docs)
    )


def test_drops_word_shuffled_texts_and_keeps_nearly_all_others(spark):
    rng = random.Random(6)
    phrases = [generate_text(("saying", i), 6) for i in range(150)]
    texts = [" ".join(rng.sample(phrases, 15)) for _ in range(700)]
    shuffled = [" ".join(rng.sample(text.split(), 90)) for text in texts[:100]]
    docs = documents(spark, enumerate(texts + shuffled))
    retained_ids = collect_sorted(
        drop_low_quality(docs, docs.where("doc_id < 400")), "doc_id"
    )
    assert len(retained_ids) >= 0.97 * 700 and max(retained_ids) < (700,)


def test_quantile_cutoff_is_inclusive(spark):
    docs = documents(spark, [(i, generate_text(i % 5, 40)) for i in range(10)])
    assert (
        drop_low_quality(
            docs, docs.where("doc_id < 5"), cutoff=PerplexityCutoff(0.5)
        ).count()
        == 6
    )


def test_trusted_words_are_more_probable_than_unseen_words_of_same_shape(spark):
    def make_texts(prefix):
        return [
            " ".join(f"{prefix}{line:03}{i:02}" for i in range(100))
            for line in range(700)
        ]

    def score_texts(texts):
        scores_df = model.perplexities(documents(spark, enumerate(texts)))
        return [value for (value,) in collect_sorted(scores_df, "perplexity")]

    trusted = make_texts("w")
    model = LanguageModel.fit(
        documents(spark, enumerate(trusted)), ModelSettings(cross_fit=False)
    )
    reversed_text_scores = score_texts(
        " ".join(reversed(line.split())) for line in trusted
    )
    assert max(score_texts(trusted)) < 2 < min(reversed_text_scores)
    assert (
        min(reversed_text_scores)
        == max(reversed_text_scores)
        < min(score_texts(make_texts("x")))
    )


def test_scores_are_independent_of_vocabulary_size(spark):
    docs = documents(
        spark, [(i, generate_text(i, 150).replace(" ", ", ")) for i in range(60)]
    )
    small_vocab_model, large_vocab_model = (
        LanguageModel.fit(
            docs.where("doc_id < 40"), ModelSettings(3, size), shard_bytes=1500
        )
        for size in (60, 1 << 14)
    )
    assert collect_sorted(small_vocab_model.perplexities(docs)) == collect_sorted(
        large_vocab_model.perplexities(docs)
    )


def test_ngrams_too_wide_for_one_integer_are_counted_exactly():
    ids = np.random.default_rng(1).integers(0, 1 << 64, (4, 20_000), np.uint64)
    ids = np.hstack([ids, ids[:, ::3]])
    ngrams, counts = Ngrams.of(ids).summed(np.ones(ids.shape[1], np.int64))
    actual = zip(
        zip(*(ngrams.ids(row).tolist() for row in (1, 2, 3, 0))), counts.tolist()
    )
    assert list(actual) == sorted(Counter(zip(*ids[[1, 2, 3, 0]].tolist())).items())


@pytest.mark.parametrize("size", [0, 1, 1023, 1024])
@pytest.mark.parametrize("key_bits", [1, 52, 53, 54, 63])
def test_argsort_keys_sorts_with_and_without_spare_bits_for_indices(size, key_bits):
    keys = np.random.default_rng(2).integers(0, 1 << key_bits, size)
    order = argsort_keys(keys)
    assert sorted(order) == list(range(size)) and list(keys[order]) == sorted(keys)


@pytest.mark.parametrize("size", [0, 1, 60_000])
def test_vocabulary_words_get_short_ids_despite_hash_collisions(size):
    text = pa.array([" ".join(f"w{i}" for i in range(80_000))])
    long_ids = Vocabulary(np.zeros(0, np.int64)).ngrams(text, 2)[0][0, :-1]
    actual = Vocabulary(long_ids[:size].view(np.int64)).ngrams(text, 2)[0][0, :-1]
    assert list(actual) == [
        *range(FIRST_WORD_ID, FIRST_WORD_ID + size),
        *long_ids[size:],
    ]


def test_batch_blocks_starts_new_batch_once_target_size_is_reached():
    rows = [{"block": pack(np.arange(size))} for size in (4, 5, 1, 30, 9, 9, 2)]
    batches = [
        [len(unpack(block)[0]) for block in blocks] for blocks in batch_blocks(rows, 10)
    ]
    assert (
        batches == [[4, 5, 1], [30], [9, 9], [2]] and list(batch_blocks([], 10)) == []
    )


def test_partial_count_aggregation_matches_single_pass(spark):
    docs = documents(
        spark, [(i, generate_text(i % 40, 150)) for i in range(60)], partitions=12
    )
    single_pass, multi_part = (
        LanguageModel.fit(docs, part_bytes=size) for size in (1 << 30, 2000)
    )
    assert sorted(multi_part.counts.collect()) == sorted(single_pass.counts.collect())


@pytest.mark.parametrize("order, shard_bytes", [(3, 1500), (4, 1500), (3, 20)])
def test_splitting_hot_word_across_shards_preserves_scores(spark, order, shard_bytes):
    def generate_text_with_commas(seed):
        return generate_text(seed, 150).replace(" ", ", ")

    def get_max_shard_size(model):
        return max(
            len(unpack(row.block)[0])
            for row in model.counts.where("side = 1").collect()
        )

    train_df = documents(spark, [(i, generate_text_with_commas(i)) for i in range(60)])
    eval_df = documents(
        spark,
        enumerate(
            [*map(generate_text_with_commas, range(55, 65)), generate_text("new", 400)]
        ),
    )
    settings = ModelSettings(order, vocabulary_size=900)
    unsplit = LanguageModel.fit(train_df, settings)
    split = LanguageModel.fit(train_df, settings, shard_bytes=shard_bytes)
    assert (
        unsplit.layout.splits.max() == 1
        and get_max_shard_size(split) < get_max_shard_size(unsplit) / 4
    )
    assert collect_sorted(split.perplexities(eval_df)) == collect_sorted(
        unsplit.perplexities(eval_df)
    )


def test_long_blank_training_text_yields_uniform_model(spark):
    model = LanguageModel.fit(documents(spark, [(1, " " * 900)]), shard_bytes=100)
    scores = collect_sorted(
        model.perplexities(documents(spark, [(1, "ka"), (2, "LOMI")])), "perplexity"
    )
    assert scores[0] == scores[1]


def test_repetitions_map_to_echo_token_only_within_a_text():
    texts = ["a b b b c", "c, d, d, d", "", "d"]
    ngrams, counts = EMPTY_VOCABULARY.ngrams(pa.array(texts), 2)
    token_pattern = "".join(
        {ECHO: "E", END: "$"}.get(word, ".") for word in ngrams[0].tolist()
    )
    assert (token_pattern, counts.tolist()) == ("..EE.$....EEE$.$", [6, 8, 0, 2])
    assert np.flatnonzero(ngrams[1] == BEGIN).tolist() == [0, 6, 14]


def test_rejects_corrupted_text_using_per_language_cutoffs(spark):
    # Deliberately corrupted synthetic text.
    corrupted = [
        generate_text(1, 80).upper(),
        generate_text(2, 80).replace(" ", " | "),
        "ka, " * 90,
        "$$$ ### " * 30,
    ]
    clean_df = documents(spark, [(i, generate_text(i, 120)) for i in range(300)])
    other_lang_rows = [
        (1000 + i, generate_text(i, 120).replace("a", "ø").replace("e", "y"))
        for i in range(30)
    ]
    docs = (
        clean_df.union(documents(spark, enumerate(corrupted, start=500)))
        .union(documents(spark, [(600, corrupted[0])] * 200))
        .union(documents(spark, other_lang_rows).withColumn("lang", F.lit(None)))
    )
    scores = score_quality(
        docs, clean_df.where("doc_id < 200"), cutoff=WIDE_TOLERANCE_CUTOFF
    ).toPandas()
    assert sorted(scores.doc_id[~scores.kept]) == [500, 501, 502, 503, *[600] * 200]
    assert scores.perplexity[scores.lang.isna()].min() > scores.max_perplexity.min()
    perplexity_by_id = scores.set_index("doc_id").sort_index().perplexity
    trusted_scores = perplexity_by_id.loc[0:199]
    held_out_scores = perplexity_by_id.loc[200:299]
    assert trusted_scores.median() == pytest.approx(held_out_scores.median(), rel=0.15)


def test_cutoff_is_independent_of_corrupted_text_fraction(spark):
    clean_df = documents(spark, [(i, generate_text(i, 120)) for i in range(150)])
    # Deliberately corrupted synthetic text.
    corrupted_df = documents(
        spark, [(i, generate_text(i, 80).upper()) for i in range(500, 650)]
    )
    trusted_df = clean_df.where("doc_id < 100")
    untrusted_df = clean_df.where("doc_id >= 100")
    mixed_scores = score_quality(
        clean_df.union(corrupted_df), trusted_df, cutoff=WIDE_TOLERANCE_CUTOFF
    ).toPandas()
    assert sorted(mixed_scores.doc_id[mixed_scores.kept]) == list(range(150))
    clean_scores = score_quality(
        untrusted_df, trusted_df, cutoff=WIDE_TOLERANCE_CUTOFF
    ).toPandas()
    assert len(clean_scores) == 50 and set(clean_scores.max_perplexity) == set(
        mixed_scores.max_perplexity
    )


def test_tolerance_of_one_keeps_fixed_fraction_regardless_of_partitioning(spark):
    rows = [(i, generate_text(i, 60)) for i in range(100)]
    results = [
        collect_sorted(
            score_quality(docs, docs, cutoff=PerplexityCutoff(0.4, 1)),
            "doc_id",
            "perplexity",
            "kept",
        )
        for docs in (documents(spark, rows), documents(spark, rows, partitions=1))
    ]
    assert results[0] == results[1] and sum(row[2] for row in results[0]) in (40, 41)


def test_handles_edge_case_rows_without_trusted_documents(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(docs, docs.limit(0), cutoff=PerplexityCutoff(1.0))
    assert collect_sorted(filtered_df) == collect_sorted(
        documents(spark, EDGE_CASE_ROWS[3:])
    )


@pytest.mark.parametrize("broadcast_bytes", ["1000", "0"])
def test_trusted_documents_require_unanimous_labels(spark, configure, broadcast_bytes):
    configure(MAX_BROADCAST_SETTING, broadcast_bytes)
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5, None, 0),
    ]
    labels = make_df(spark, LABEL_SCHEMA, [*label_rows, (None, 1, 0)])
    docs = documents(spark, [(doc_id, "text") for doc_id in (None, *range(7))])
    assert collect_sorted(trusted_documents(docs, labels), "doc_id") == [(1,), (2,)]
    assert trusted_documents(docs, labels, max_documents=1).count() == 1


def test_empty_input_returns_no_scores(spark):
    assert (
        collect_sorted(
            score_quality(documents(spark, []), documents(spark, [(1, "ka lo")]))
        )
        == []
    )
