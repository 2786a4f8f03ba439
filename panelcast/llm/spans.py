"""Span detection and redaction for the secret and PII scanners."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.documents import sanitized_text
from panelcast.llm.tasks import prepare_workers, slices

_SPANS_SQL_TYPE = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_rule": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A half-open range of code points in a text. `by_rule` marks a rule-based match."""

    kind: str
    start: int
    end: int
    by_rule: bool = False


class Scanner(Protocol):
    """Interface for span detectors. Only texts matching the RE2 prefilter `hint` are scanned."""

    hint: str
    kinds: Sequence[str]

    def scan(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans found in each text. A text's spans may be in any order."""


def find_spans(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Scan each full text and add its `spans`, sorted by start and then in `scanner.kinds` order.

    Null and empty texts get an empty list. Rows are scanned independently, so null IDs and
    duplicate rows are preserved, as are all columns except an existing `spans`. Empty input
    returns no rows.
    """
    return docs.withColumn(
        "spans", _build_scan_column(docs.sparkSession, scanner, None)["spans"]
    )


def redact(docs: DataFrame, scanner: Scanner, marker: str = "[REDACTED]") -> DataFrame:
    """Replace the spans that `find_spans` detects in `text` with `marker`, substituting `{kind}`.

    Overlapping or adjacent spans share one marker. If present, `n_chars` is updated to the new
    length. No rows are dropped, and rows without spans, including null texts, are unchanged.
    """
    redacted = _build_scan_column(docs.sparkSession, scanner, marker)["redacted"]
    scanned_df = docs.select(F.struct("*").alias("row"), redacted.alias("new"))
    row = F.col("row").withField("text", F.coalesce("new", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("new").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return scanned_df.select(row.alias("row")).select("row.*")


def replace_spans(text: str, spans: Iterable[Span], marker: str) -> str:
    """Replace the spans in `text` with `marker`. The spans must be sorted by start."""
    parts, cursor = [], 0
    for span in spans:
        if span.start > cursor or not parts:
            parts += [text[cursor : span.start], marker.format(kind=span.kind.upper())]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def filter_uncovered_spans(
    text: str, existing: Iterable[Span], candidates: Iterable[Span]
) -> list[Span]:
    """Return, in order, the candidates not fully covered by existing or already accepted spans."""
    covered, accepted = np.zeros(len(text), bool), []
    for span in existing:
        covered[span.start : span.end] = True
    for span in candidates:
        if not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            accepted.append(span)
    return accepted


def _build_scan_column(
    spark: SparkSession, scanner: Scanner, marker: str | None
) -> Column:
    """Build a struct of `spans` and `redacted` text, which is null without a marker or any spans."""
    prepare_workers(spark)

    def scan_slice(texts: pa.Array) -> pa.Array:
        matches_hint = pc.match_substring_regex(texts, scanner.hint).to_numpy(
            zero_copy_only=False
        )
        candidate_texts = texts.filter(matches_hint).to_pylist()
        spans_per_text = [
            sorted(
                spans,
                key=lambda span: (span.start, scanner.kinds.index(span.kind), span.end),
            )
            for spans in scanner.scan(candidate_texts)
        ]
        redacted = [
            replace_spans(text, spans, marker) if spans and marker is not None else None
            for text, spans in zip(candidate_texts, spans_per_text)
        ]
        columns = [
            pa.array([[], *spans_per_text], _SPANS_ARROW_TYPE),
            pa.array([None, *redacted], pa.string()),
        ]
        results = pa.StructArray.from_arrays(columns, ["spans", "redacted"])
        return results.take(np.cumsum(matches_hint) * matches_hint)

    @F.arrow_udf(f"struct<spans: {_SPANS_SQL_TYPE}, redacted: string>")
    def scan(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays([scan_slice(batch["text"]) for batch in batches])

    return scan(sanitized_text())
