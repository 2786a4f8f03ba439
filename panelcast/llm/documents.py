"""Helpers for reading text from a documents table and applying keep/drop decisions to its rows.

Ids need not be unique, so decisions are keyed by `doc_id` and `text_key`, a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import quoted
from panelcast.operators.ordering import latest_per_key
from panelcast.operators.skew import fits_broadcast, repartition_scan
from panelcast.sources.scratch import materialize_parquet
from panelcast.sources.tables import Table

DOCUMENTS = Table("documents", None)
EMBEDDINGS = Table("embeddings", None)
LABELS = Table("labels", None)


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_key() -> Column:
    """Return the text hash that distinguishes rows with the same id."""
    return F.xxhash64(sanitized_text()).alias("text_key")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, with enough partitions for CPU-intensive text processing."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    return repartition_scan(texts, "doc_id")


def dedup_sort_key(*leading_cols: Column) -> Column:
    """Return a key that sorts the preferred row first: by `leading_cols`, id, then text hash."""
    return F.struct(
        *leading_cols, F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"
    )


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of `docs` marked `kept`, unchanged. Expects one decision per row.

    If `once` is set, rows with the same id and text are deduplicated. The remaining columns break
    ties, so the result is deterministic.

    Typically few keys are dropped or duplicated. If their measured size fits a broadcast, all other
    rows avoid a shuffle. Otherwise the texts are shuffled once.
    """
    # Use a string join key: struct keys would need a cast, which makes Spark reshuffle the texts.
    join_key = F.concat_ws(":", F.col("doc_id").cast("long"), text_key())
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    by_key = decisions.groupBy(F.concat_ws(":", "doc_id", "text_key").alias("key"))
    needs_dedup = (F.lit(once) & (F.count("*") > 1)).alias("repeats")
    key_decisions = materialize_parquet(
        by_key.agg(F.bool_or("kept").alias("kept"), needs_dedup), "verdicts"
    )

    affected_keys = key_decisions.where("repeats OR NOT kept").select("key")
    if not fits_broadcast(affected_keys):
        # Unlike a semi-join, an inner join isn't pushed below the window, so it reuses its shuffle.
        kept_keys = key_decisions.where("kept").select("key")
        return (
            (_deduplicate_by_key(keyed_docs) if once else keyed_docs)
            .join(kept_keys, "key")
            .select("row.*")
        )

    kept_docs = keyed_docs.join(F.broadcast(affected_keys), "key", "left_anti")
    if not (
        duplicate_keys := key_decisions.where("repeats AND kept").select("key")
    ).isEmpty():
        kept_docs = kept_docs.union(
            _deduplicate_by_key(
                keyed_docs.join(F.broadcast(duplicate_keys), "key", "left_semi")
            )
        )
    return kept_docs.select("row.*")


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    non_text_cols = [
        f"row.{quoted(name)}" for name in df.select("row.*").columns if name != "text"
    ]
    tiebreaker = F.to_json(F.struct(F.col("row.text").isNotNull(), *non_text_cols))
    return latest_per_key(
        df.withColumn("details", tiebreaker), ["key"], ["details"]
    ).drop("details")
