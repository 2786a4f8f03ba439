"""Write streams to stored tables with exactly-once semantics across restarts.

Spark replays an incomplete micro-batch with the same batch ID and rows. Writes to a `KeyedTable`
are idempotent per batch ID, so a replay applies only the writes that are still missing.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.session import temporary_settings
from panelcast.sources import files
from panelcast.sources.keyed_table import KeyedTable

_WAIT_SECONDS = 1
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These jobs accept arbitrarily late data, so state is never evicted. RocksDB keeps it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # State partitions can't be coalesced at runtime, so Spark's default of 200 would slow startup.
    _SHUFFLE_PARTITIONS_SETTING: "16",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, batch size and state partitioning settings for a stream.

    Without an `interval`, such as '5 minutes', the stream processes the available files and stops.
    `state_partitions` defaults to the session's shuffle partitions if set, and otherwise to 16.
    It cannot be changed after the first run, so choose it for the eventual size of the state.
    """

    interval: str | None = None
    files_per_batch: int = 1000
    state_partitions: int | None = None


AVAILABLE_NOW = StreamSettings()


def start(
    stream_df: DataFrame,
    apply_batch: Callable[[str, DataFrame], None],
    store_path: str,
    stream_name: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch's name and rows to `apply_batch`.

    The checkpoint is stored under `store_path`, alongside the tables that the query writes.
    """
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: apply_batch(f"batch-{batch_id}", batch_df)
        )
        .option(
            "checkpointLocation", files.join_path(store_path, "progress", stream_name)
        )
        .trigger(**trigger)
    )
    partition_conf = (
        {_SHUFFLE_PARTITIONS_SETTING: str(settings.state_partitions)}
        if settings.state_partitions
        else {}
    )
    # A stream copies the session's settings when it starts.
    with temporary_settings(
        stream_df.sparkSession, partition_conf, defaults=_STATE_SETTINGS
    ):
        return writer.start()


def make_upsert_handler(table: KeyedTable) -> Callable[[str, DataFrame], None]:
    """Return a batch handler that upserts into `table`."""

    def apply_batch(batch_name: str, batch_df: DataFrame) -> None:
        if table.has(batch_name):
            # A replayed batch must still be evaluated so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
        table.apply(batch_name, batch_df)

    return apply_batch


def await_all_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_WAIT_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
