"""Streaming job for the education index. Late results for past school years are never dropped."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.schools.corrections import get_index_table
from panelcast.schools.scores import clean_results, unusable_results, weighted_index
from panelcast.sources.files import join_path
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import SCHOOL_RESULTS
from panelcast.streaming.runner import (
    AVAILABLE_NOW,
    StreamSettings,
    make_upsert_handler,
    start,
    await_all_streams,
)


def get_quarantine_table(spark: SparkSession, store_path: str) -> KeyedTable:
    """Return the table of results quarantined by `track_index`, with their rejection reasons."""
    schema = f"{SCHOOL_RESULTS.schema}, verdict string"
    return KeyedTable(spark, join_path(store_path, "quarantine"), schema, ["result_id"])


def track_index(
    spark: SparkSession,
    feed_path: str,
    store_path: str,
    pace: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the stored education index, deduplicating results by `result_id`."""
    feed_df = SCHOOL_RESULTS.stream(spark, feed_path, pace.files_per_batch)
    table = get_index_table(spark, join_path(store_path, "index"))
    index_df = weighted_index(clean_results(feed_df.dropDuplicates(["result_id"])))
    upsert_quarantine = make_upsert_handler(get_quarantine_table(spark, store_path))

    def quarantine_batch(batch_name: str, invalid_df: DataFrame) -> None:
        upsert_quarantine(batch_name, invalid_df.dropDuplicates(["result_id"]))

    await_all_streams(
        start(index_df, make_upsert_handler(table), store_path, "index", pace),
        start(
            unusable_results(feed_df), quarantine_batch, store_path, "quarantine", pace
        ),
    )
    return table.read()
