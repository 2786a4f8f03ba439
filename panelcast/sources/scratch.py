"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import temporary_settings
from panelcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The application's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir and files.is_within(spark, current_dir, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named directory that is deleted when the application exits."""
    path = files.join_path(get_scratch_dir(spark), f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def create_temp_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new temporary directory, so sibling files are cleaned up too."""
    return files.join_path(create_temp_dir(spark, label), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once and cut their lineage, for results that are read more than once."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_partitioned(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve partitioning so joins on the same keys avoid a shuffle.

    An adaptive plan hides its partitioning from the checkpoint, so AQE is disabled for planning.
    Intended for aggregations: any join in the input plan would lose AQE's skew handling.
    """
    with temporary_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows._jdf.queryExecution().executedPlan()
    return materialize(rows)


def materialize_parquet(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Like `materialize`, but use Parquet for compression, column pruning and size statistics."""
    return _write_and_read(rows, create_temp_path(rows.sparkSession, label), options)


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest iteration's state."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Save the next state, then delete the previous one. `rows` may depend on the old state."""
        spark = rows.sparkSession
        checkpoint_dir = create_temp_dir(spark, self._label)
        state_df = _write_and_read(
            rows, files.join_path(checkpoint_dir, self._label), {}
        )
        if self._folder:
            fs, previous_path = files.resolve_hadoop_path(spark, self._folder)
            fs.delete(previous_path, True)
        self._folder = checkpoint_dir
        return state_df


def _write_and_read(
    rows: DataFrame, path: str, options: Mapping[str, str]
) -> DataFrame:
    rows.write.options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
