"""Helpers for running this package's code in Spark tasks on size-limited batches of text."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.llm.arrays import counts_to_offsets, find_run_offsets
from panelcast.session import temporary_settings
from panelcast.sources.code import ship_package

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and limit the Arrow batch size.

    Several copies of each batch are held off-heap, which takes hundreds of megabytes at Spark's
    default batch size. A size already configured on the session is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each action deletes its shuffle files as soon as it completes."""
    return temporary_settings(spark, {}, {_SHUFFLE_CLEANUP_SETTING: "true"})


def release_memory() -> None:
    """Release unused memory to the OS so that a reused worker doesn't stay at its peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    payload_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Split the DataFrame's Arrow batches with `slices` and apply `func` to each slice."""
    return map_batches(
        df, lambda batches: map(func, slices(batches, payload_col, slice_bytes)), schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, preparing the workers first and releasing memory after."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def slices(
    batches: Iterable[pa.RecordBatch],
    payload_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices at row boundaries.

    Excluding its last row, each slice has fewer than `slice_bytes` bytes in `payload_col`.
    """
    for batch in batches:
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch[payload_col]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(find_run_offsets(byte_offsets // slice_bytes)):
            yield batch.slice(start, end - start)
