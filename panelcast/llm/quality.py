"""Quality filtering by perplexity under a trusted-text model, with per-language quantile cutoffs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from panelcast.llm.documents import (
    filter_by_decisions,
    text_key,
    select_texts,
    sanitized_text,
)
from panelcast.llm.kneser_ney import TEXT_KEY, LanguageModel, ModelSettings
from panelcast.operators.skew import fits_broadcast, salted_join
from panelcast.sources.scratch import materialize_parquet

# Quantiles are computed without sampling, on log-perplexities rounded up to this bucket width.
_STEP = 0.001


@dataclass(frozen=True)
class PerplexityCutoff:
    """A per-language perplexity threshold, set at the `quantile` of the language's trusted texts.

    About that fraction of texts resembling the trusted ones is kept, and the amount of low-quality
    text in the corpus doesn't affect the cutoff. Scores of texts below `short_bytes` have much
    higher variance, so short and long texts get separate quantiles, provided the group has enough
    trusted texts for one to exceed it. With few trusted texts, use `tolerance` to scale the cutoff.

    A language with no trusted words falls back to the quantile of all its texts, which rejects at
    most `1 - quantile` of them. All languages use this fallback if the trusted documents have no
    `lang` column, or if `cross_fit` is off, since a model's scores on its training data are biased.
    """

    quantile: float = 0.99
    tolerance: float = 1.0
    short_bytes: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.quantile <= 1 <= self.tolerance:
            raise ValueError(
                "A cutoff needs 0 < quantile <= 1 and a tolerance of at least 1"
            )


def trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int | None = None
) -> DataFrame:
    """Return documents whose labels all have `quality` 1 and no `toxic` flag, ignoring nulls.

    By default all are returned, so the model grows with the corpus. For a smaller model,
    `max_documents` selects the ids with the smallest hashes. If the ids are too large to broadcast,
    a shuffle join is used and its result is materialized, as model fitting reads it several times.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL").groupBy("doc_id")
    is_trusted = (F.min("quality") == 1) & (F.zeroifnull(F.max("toxic")) == 0)
    trusted_ids = (
        labels_by_doc.agg(is_trusted.alias("good")).where("good").select("doc_id")
    )
    if max_documents is not None:
        trusted_ids = trusted_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
    trusted_ids = materialize_parquet(trusted_ids, "trusted-ids")
    if fits_broadcast(trusted_ids):
        return docs.join(F.broadcast(trusted_ids), "doc_id", "left_semi")
    return materialize_parquet(
        docs.join(trusted_ids, "doc_id", "left_semi"), "trusted-documents"
    )


def score_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    cutoff: PerplexityCutoff = PerplexityCutoff(),
) -> DataFrame:
    """Return `doc_id`, `lang`, `perplexity`, `max_perplexity`, `kept` and `text_key` per document.

    The model is fitted on `trusted_docs`, which may overlap `docs`; if there are none, it is
    uniform. Texts are scored in full. Null, empty or blank texts have no perplexity and are
    rejected. The cutoff is inclusive. A null `lang` is treated as a separate language. Duplicate
    texts and rows get the same score and count once in the quantiles. Ids may be null, other
    columns are ignored, and empty input returns no rows.
    """
    row_keys = materialize_parquet(_select_row_keys(docs), "quality-rows")
    model = LanguageModel.fit(select_texts(trusted_docs), settings)
    has_reference = settings.cross_fit and "lang" in map(
        str.lower, trusted_docs.columns
    )
    reference_keys = (
        _select_row_keys(trusted_docs) if has_reference else row_keys.limit(0)
    )
    reference_keys = materialize_parquet(
        reference_keys.select("language", *TEXT_KEY).distinct(), "trusted-texts"
    )

    texts = select_texts(docs)
    total_bytes = _total_bytes(row_keys)
    if _has_unknown_texts(reference_keys, row_keys):
        texts = texts.union(select_texts(trusted_docs))
        total_bytes = total_bytes + _total_bytes(reference_keys)
    scores = model.perplexities(texts, total_bytes)
    scored_docs = materialize_parquet(
        salted_join(row_keys, scores, TEXT_KEY, ["row_no"]), "perplexities"
    )
    cutoffs = _compute_cutoffs(
        scored_docs, reference_keys.join(scores, TEXT_KEY), cutoff
    )
    max_perplexity = F.when(
        F.col("n_bytes") < cutoff.short_bytes, F.col("short")
    ).otherwise(F.col("long"))

    return salted_join(scored_docs, cutoffs, ["language"], ["row_no"]).select(
        "doc_id",
        "language.lang",
        "perplexity",
        max_perplexity.alias("max_perplexity"),
        F.coalesce(F.col("perplexity") <= max_perplexity, F.lit(False)).alias("kept"),
        "text_key",
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    cutoff: PerplexityCutoff = PerplexityCutoff(),
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with all their columns unchanged."""
    return filter_by_decisions(
        docs, score_quality(docs, trusted_docs, settings, cutoff)
    )


def _select_row_keys(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.struct("lang").alias("language"),
        text_key(),
        F.octet_length(sanitized_text()).alias("n_bytes"),
        F.monotonically_increasing_id().alias("row_no"),
    )


def _total_bytes(df: DataFrame) -> int:
    return df.agg(F.sum("n_bytes")).first()[0] or 0


def _has_unknown_texts(df: DataFrame, known_keys: DataFrame) -> bool:
    """Check for texts missing from `known_keys`. A union avoids join skew from duplicates."""
    combined = df.select(*TEXT_KEY, F.lit(True).alias("other"))
    combined = combined.union(known_keys.select(*TEXT_KEY, F.lit(False)))
    return (
        not combined.groupBy(*TEXT_KEY)
        .agg(F.every("other").alias("other"))
        .where("other")
        .isEmpty()
    )


def _compute_cutoffs(
    scored_docs: DataFrame, trusted_scores: DataFrame, cutoff: PerplexityCutoff
) -> DataFrame:
    """Compute `short` and `long` cutoffs per language. Spark's exact quantiles use histograms."""
    bucket = F.floor(F.ln("perplexity") / _STEP) + 1
    is_short = F.col("n_bytes") < cutoff.short_bytes

    def compute_threshold(buckets: Column) -> Column:
        return F.exp(F.percentile(buckets, cutoff.quantile) * _STEP) * cutoff.tolerance

    def compute_group_threshold(in_group: Column) -> Column:
        has_enough_samples = F.count_if(in_group) * (1 - cutoff.quantile) >= 1
        return F.when(
            has_enough_samples, compute_threshold(F.when(in_group, bucket))
        ).otherwise(compute_threshold(bucket))

    def group_by_language(df: DataFrame) -> GroupedData:
        return (
            df.select("language", *TEXT_KEY, "perplexity")
            .distinct()
            .groupBy("language")
        )

    fallback_cutoffs = group_by_language(scored_docs).agg(
        compute_threshold(bucket).alias("of_all")
    )
    trusted_cutoffs = group_by_language(trusted_scores).agg(
        compute_group_threshold(is_short).alias("short"),
        compute_group_threshold(~is_short).alias("long"),
    )
    cutoff_cols = (F.coalesce(name, "of_all").alias(name) for name in ("short", "long"))
    return fallback_cutoffs.join(trusted_cutoffs, "language", "left").select(
        "language", *cutoff_cols
    )
