"""Tests for secret detection and redaction. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.secret_scan import (
    ALLOWED_PATTERNS,
    CHARACTER_CLASSES,
    SecretScanner,
    rolling_entropy,
)
from panelcast.llm.spans import Span, find_spans, redact
from tests.comparison import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "toKen",
    "AKIA",
    "Q7ZZ4B",
    "0a1b2c3d4e5f6a7b",
    *"=: '\"é",
]
RANDOM_KEY = "q7Zt3VbX9kLm2WcR8yHn5JdF"


def scan_spans(text, scanner=SecretScanner()):
    return scanner.scan([text])[0]


def plain_rules(text):
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        (Span(kind, *m.span(), True) for kind, m in matches),
        key=lambda span: span.start,
    )


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(3000)]
    docs = documents(spark, enumerate(texts))
    actual = collect_sorted(find_spans(docs, SecretScanner()), "doc_id", "spans")
    rule_spans = [
        [tuple(span) for span in spans if span.by_rule] for _, spans in actual
    ]
    assert rule_spans == list(map(plain_rules, texts))
    assert {span[0] for spans in rule_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@settings(deadline=None, database=None)
@given(st.text("abcd", max_size=40), st.integers(1, 9))
def test_rolling_entropy_matches_per_window_entropy(text, window):
    window_counts = (
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    ]
    assert list(rolling_entropy(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet, length",
    [
        ("0123456789ABCDEF", 32),
        (string.ascii_uppercase + "234567", 32),
        (string.ascii_lowercase + string.digits, 32),
        (string.ascii_letters + string.digits + "+/", 24),
    ],
)
def test_detects_high_entropy_strings_without_keyword(alphabet, length):
    rng = random.Random(2)
    texts = [f"see {''.join(rng.choices(alphabet, k=length))} here" for _ in range(500)]
    assert (
        sum(
            [span[1:3] for span in scan_spans(text)] == [(4, 4 + length)]
            for text in texts
        )
        >= 475
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b8c1e-9a47-4d06-b5e3-7c1d0a6f4e92",
        "sha384-" + RANDOM_KEY,
        "AbstractSingletonProxyFactoryBean2",
        "com/blog/2021/03/why-quick-jobs-vex-my-v2-API",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "Donaudampfschifffahrtsgesellschaft",
        "a1" * 15,
        "the token is short: token=abc",
    ],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert scan_spans(f"see {harmless} here") == []


@pytest.mark.parametrize(
    "before",
    ["https://h.io/example/", "EXAMPLE_KEY_", "bot-12345678-", "sha256-" + "A" * 90],
)
def test_allowlisted_substring_does_not_hide_adjacent_secret(before):
    (span,) = scan_spans(f"{before}{RANDOM_KEY}/example")
    assert span.start <= len(before) and span.end >= len(before + RANDOM_KEY)


def reference_entropy_spans(text, covered):
    """Yield high-entropy spans, recounting each window and removing allowlisted patterns one at a time."""

    def shannon_entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    def split_on_allowlist(start, segment):
        for pattern in ALLOWED_PATTERNS:
            if (
                masked := re.sub(pattern, lambda match: " " * len(match[0]), segment)
            ) != segment:
                remaining = re.finditer(r"\S+", masked)
                return [
                    part
                    for match in remaining
                    for part in split_on_allowlist(start + match.start(), match[0])
                ]
        return [(start, segment)]

    for char_class in CHARACTER_CLASSES:
        for run in re.finditer(f"[{char_class.characters}]+", text):
            for start, segment in split_on_allowlist(run.start(), run[0]):
                windows = [
                    segment[i:][: char_class.window]
                    for i in range(len(segment) - char_class.window + 1)
                ]
                is_mixed = all(
                    re.search(pattern, segment) for pattern in char_class.mixture
                )
                offsets = set(range(start, start + len(segment)))
                if (
                    is_mixed
                    and max(map(shannon_entropy, windows), default=0)
                    >= char_class.min_bits
                ):
                    if not offsets <= covered:
                        yield Span(char_class.kind, start, start + len(segment))
                    covered |= offsets


def test_all_spans_match_reference_scan():
    rng = random.Random(3)
    fragments = [
        *TEXT_FRAGMENTS,
        RANDOM_KEY,
        "example",
        "12345678",
        "9F3C7A1E5B2D",
        "MFZW2ZLTOQ5X",
        *"/-_",
    ]
    fragments += [
        "3f2b8c1e-9a47-4d06-b5e3-7c1d0a6f4e92",
        "sha1-",
        "quick-brown-vexing-jumps",
    ]
    kinds = set()
    for text in ("".join(rng.choices(fragments, k=20)) for _ in range(1500)):
        rule_spans = plain_rules(text)
        covered = {i for span in rule_spans for i in range(span.start, span.end)}
        assert sorted(scan_spans(text)) == sorted(
            [*rule_spans, *reference_entropy_spans(text, covered)]
        )
        kinds.update(span.kind for span in scan_spans(text))
    assert kinds == set(SecretScanner().kinds)


def test_allowlist_suppresses_entropy_matches_but_not_rule_matches():
    scanner = SecretScanner(allowed_values={RANDOM_KEY})
    assert scan_spans(RANDOM_KEY) == [Span("entropy_base64", 0, 24)]
    assert scan_spans(f"{RANDOM_KEY} token: {RANDOM_KEY}", scanner) == [
        Span("assign", 25, 56, True)
    ]


def test_redaction_changes_only_rows_with_secrets(spark):
    text_with_secrets = f"\N{HOUSE BUILDING} token = '{'0a1b' * 10}' and {RANDOM_KEY}"
    rows = [
        *EDGE_CASE_ROWS,
        (1, text_with_secrets),
        (2, "x " * 2_000_000 + "passwd=" + "z" * 500_000),
    ]
    docs = documents(spark, rows)
    redacted_df = redact(docs, SecretScanner())
    assert redacted_df.dtypes == docs.dtypes
    unchanged_df = redacted_df.where("doc_id IS NULL OR doc_id NOT IN (1, 2)")
    assert collect_sorted(unchanged_df) == collect_sorted(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert collect_sorted(
        redacted_df.where("doc_id IN (1, 2)").selectExpr("right(text, 28)", "n_chars")
    ) == [
        ("x x x x x x x x x [REDACTED]", 4_000_010),
        ("\N{HOUSE BUILDING} [REDACTED]' and [REDACTED]", 28),
    ]
    assert find_spans(redacted_df, SecretScanner()).where("size(spans) > 0").isEmpty()


def test_redaction_handles_empty_input(spark):
    assert collect_sorted(redact(documents(spark, []), SecretScanner())) == []
