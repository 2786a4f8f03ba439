"""Tests for PII detection. All addresses, numbers and dates in this file are synthetic."""

import hashlib
import random
import re
import time
from itertools import product

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from panelcast.llm import pii_candidates, queries
from panelcast.llm.documents import DOCUMENTS
from panelcast.llm.pii import PiiScanner, TreeEnsemble
from panelcast.llm.pii_examples import generate_synthetic_examples
from panelcast.llm.spans import Span, find_spans, redact
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.handwritten_sentences import SENTENCES

TEXT_FRAGMENTS = [
    "4111",
    "1111",
    "18",
    "0",
    "256.",
    "9.",
    "007.",
    "+1",
    "a@b",
    ".c",
    *"@_ -().é",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return PiiScanner.fit(generate_synthetic_examples(spark))


def plain_rules(text):
    def get_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(sum(divmod(v * (1 + n % 2), 10)) for n, v in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 12 <= len(get_digits(v)) <= 19 and passes_luhn(get_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        Span(kind, *match.span(), True)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_spans_match_reference_regexes():
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(5000)]
    actual = list(map(pii_candidates.rule_spans, texts))
    assert actual == list(map(plain_rules, texts))
    assert {span.kind for spans in actual for span in spans} == set(
        pii_candidates.RULE_KINDS
    )


def test_prefilter_matches_every_text_with_a_candidate():
    at_variants = ["@", " @ ", " at ", " AT ", "[at]", " ( At ) ", "{at}"]
    dot_variants = [".", " dot ", " DOT ", " [dot] ", "(dot)", "{ Dot }"]
    addresses = [
        f"jane{at}example{dot}org" for at, dot in product(at_variants, dot_variants)
    ]
    rng = random.Random(1)
    fragments = [
        *TEXT_FRAGMENTS,
        *at_variants,
        *dot_variants,
        *["jane", "fe", ":", "::"] * 3,
    ]
    texts = addresses + ["".join(rng.choices(fragments, k=6)) for _ in range(20_000)]
    candidate_texts = [
        text for text in texts if any(pii_candidates.generate_candidates(text))
    ]
    assert set(addresses) < set(candidate_texts)
    prefilter_mask = pc.match_substring_regex(
        candidate_texts, pii_candidates.PREFILTER_PATTERN
    ).to_pylist()
    assert [
        text for text, matched in zip(candidate_texts, prefilter_mask) if not matched
    ] == []


def test_detects_obfuscated_email_in_text_without_digits(spark, scanner):
    docs = documents(spark, [(1, "Write to jane at example [dot] com today.")])
    assert collect_sorted(redact(docs, scanner, "<{kind}>"), "text") == [
        ("Write to <EMAIL> today.",)
    ]


def test_precision_and_recall_on_held_out_synthetic_examples(spark, scanner):
    texts, labels = zip(*generate_synthetic_examples(spark, 3000, seed=99).collect())
    true_pos = false_neg = false_pos = 0
    for true_spans, spans in zip(labels, scanner.scan(texts)):
        covered = {offset for span in spans for offset in range(span.start, span.end)}
        if true_spans:
            detected = covered >= set(range(true_spans[0].start, true_spans[0].end))
            true_pos = true_pos + detected
            false_neg = false_neg + (not detected)
        else:
            false_pos += any(not span.by_rule for span in spans)
    assert true_pos >= 0.95 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )


def test_probabilities_are_calibrated(spark, scanner):
    texts, labels = zip(*generate_synthetic_examples(spark, 3000, seed=98).collect())
    predictions = [
        (p, span[:3] in labels[text_index])
        for text_index, span, p in scanner.judge(texts)
    ]
    probabilities, outcomes = np.array(predictions).T
    for bin_mask in (probabilities < 0.5, probabilities >= 0.5):
        assert probabilities[bin_mask].mean() == pytest.approx(
            outcomes[bin_mask].mean(), abs=0.02
        )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Write to jo.doe [at] mailbox [dot] org today.",
            ["jo.doe [at] mailbox [dot] org"],
        ),
        ("You can reach Kim on (415) 555-0132 after six.", ["(415) 555-0132"]),
        ("Kim was born on 14.03.1987 in a village.", ["14.03.1987"]),
        ("The notice was published on 14.03.1987 in a paper.", []),
        ("My phone is 4155550132, thanks.", ["4155550132"]),
        ("My order is 4155550132, thanks.", []),
        (
            "Pay into DE89 3704 0044 0532 0130 00 by May.",
            ["DE89 3704 0044 0532 0130 00"],
        ),
        ("We met at noon. It ran from 1990-2004 and cost 2 500 000.", []),
    ],
)
def test_detection_uses_format_and_context_in_handwritten_sentences(
    scanner, text, expected
):
    assert [text[span.start : span.end] for span in scanner.scan([text])[0]] == expected


def test_precision_and_recall_on_handwritten_sentences(scanner):
    true_pos, false_neg, false_pos = [], [], []
    for annotated in (sentence.replace("\\n", "\n") for sentence in SENTENCES):
        text, true_span = re.sub("<<|>>", "", annotated), range(
            annotated.find("<<"), annotated.find(">>") - 2
        )
        spans = [range(span.start, span.end) for span in scanner.scan([text])[0]]
        if true_span:
            (true_pos if set(true_span) <= set().union(*spans) else false_neg).append(
                text
            )
        false_pos += [text for span in spans if set(span).isdisjoint(true_span)]
    assert len(SENTENCES) >= 100
    assert len(true_pos) >= 0.9 * len(true_pos + false_neg), false_neg
    assert len(true_pos) >= 0.9 * len(true_pos + false_pos), false_pos


def test_scanning_windows_around_digits_and_at_signs_matches_full_scan(monkeypatch):
    rng = random.Random(2)
    fragments = [
        *TEXT_FRAGMENTS,
        " at ",
        "[AT]",
        " dot ",
        "fe::",
        "May ",
        "GB29",
        "NWBK",
        "w" * 60,
        "so " * 120,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1000)] + SENTENCES
    windowed_candidates = [
        sorted(pii_candidates.generate_candidates(text)) for text in texts
    ]
    monkeypatch.setattr(
        pii_candidates, "_surroundings", lambda text, *_: [(0, len(text))]
    )
    assert windowed_candidates == [
        sorted(pii_candidates.generate_candidates(text)) for text in texts
    ]


def test_saved_detector_matches_reference_regexes_on_sample(
    spark, scanner, sample_dir, tmp_path
):
    def format_spans(spans):
        sorted_spans = sorted(
            spans, key=lambda s: (s.start, scanner.kinds.index(s.kind), s.end)
        )
        return ",".join(f"{span.kind}:{span.start}:{span.end}" for span in sorted_spans)

    expected = []
    path = str(tmp_path / "detector.json")
    for doc_id, text in collect_sorted(
        DOCUMENTS.load(spark, sample_dir), "doc_id", "text"
    ):
        rule_spans = plain_rules(text)
        counts = (
            sum(span.kind == kind for span in rule_spans)
            for kind in pii_candidates.RULE_KINDS
        )
        digest = hashlib.sha256(format_spans(rule_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, format_spans(scanner.scan([text])[0]))
        )
    scanner.save(spark, path)
    assert (
        collect_sorted(queries.personal_data_spans(spark, sample_dir, path)) == expected
    )


def test_fit_accepts_null_and_duplicate_examples(spark):
    examples = generate_synthetic_examples(spark, 400)
    edge_cases = (
        examples.limit(2).selectExpr("string(NULL)", "spans").union(examples.limit(2))
    )
    without_spans = examples.limit(2).withColumn("spans", F.lit(None))
    fitted = PiiScanner.fit(examples.union(edge_cases).union(without_spans), trees=1)
    assert fitted.scan(["", "a@b.c"]) == [[], [Span("email", 0, 5, True)]]


def test_thresholds_filter_candidates_but_keep_rule_matches(scanner):
    text = "call (415) 555-0132 or +1 415 555 0133"
    assert scanner.with_thresholds(phone=2.0).scan([text]) == [
        [Span("phone", 23, 38, True)]
    ]


def test_exported_tree_margins_match_mllib(spark):
    values = np.random.default_rng(1).integers(0, 5, (300, 3)).astype(float)
    rows = [(row, float(row[0] * row[1] > row[2])) for row in values.tolist()]
    df = make_df(spark, "values array<double>, label double", rows)
    df = df.withColumn("features", array_to_vector(F.col("values")))
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(df)
    expected = [row.rawPrediction[1] for row in model.transform(df).collect()]
    np.testing.assert_allclose(
        TreeEnsemble.of(spark, model).margins(values), expected, atol=1e-12
    )


@pytest.mark.parametrize("unit", ["a", "7", "a.", "+1", "a@", "1:"])
def test_scans_long_repetitive_input_in_linear_time(scanner, unit):
    start = time.process_time()
    scanner.scan([unit * 100_000 + " @ 1.1.1." + "9" * 5000])
    assert time.process_time() - start < 20


def test_redacts_pii_and_leaves_edge_case_rows_unchanged(spark, scanner):
    text = (
        "\N{HOUSE BUILDING} jo@mailbox.org 10.0.0.1 4111-1111-1111-1111 SSN 219-09-9999"
    )
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, text)])
    redacted_df = redact(docs, scanner, "<{kind}>")
    expected = "\N{HOUSE BUILDING} <EMAIL> <IP> <CARD> SSN <NATIONAL_ID>"
    assert collect_sorted(redacted_df) == collect_sorted(
        documents(spark, [*EDGE_CASE_ROWS, (1, expected)])
    )
    assert collect_sorted(find_spans(documents(spark, []), scanner)) == []


def test_fit_raises_on_too_few_examples(spark):
    with pytest.raises(ValueError, match="Too few"):
        PiiScanner.fit(generate_synthetic_examples(spark, 1))
