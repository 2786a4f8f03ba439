"""Data skew mitigation, mainly for joins on hot keys.

Each row is salted using columns that vary within a key. The other side of the join is replicated
only for the salts that actually occur with each key, so a rare key needs just one copy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.scratch import materialize

MAX_BROADCAST_SETTING = "spark.panelcast.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_SALT = "_salt"
_MAX_SALTS = 4096
_MIN_BYTES_PER_TASK = 256 * 1024
_FULL_TASK_BYTES = 64 * 1024 * 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_scan(df: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a scan with too few files to use all cores, ahead of expensive per-row work.

    Each Parquet row group is read by one task. Tables with enough of them are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(df)
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes > cores * _FULL_TASK_BYTES
        or not 0 < len(df.inputFiles()) <= num_partitions // 2
    ):
        return df
    return df.repartition(num_partitions, *id_cols)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Runs a job to measure its size as JSON."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= _broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if it passes `fits_broadcast`."""
    return F.broadcast(df) if fits_broadcast(df) else df


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    *aggregates: Column,
    few_groups: bool = True,
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    Replaces `aggregate.over(Window.partitionBy(keys))` and likewise treats null keys as a group.
    """
    groups_df = summarize_groups(df, keys, salt_cols, *aggregates)
    return join_groups(df, groups_df, keys, salt_cols, few_groups)


def summarize_groups(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate to one row per group, also collecting the group's salts for `join_groups`."""
    salts = F.collect_set(_salt(df, salt_cols)).alias(_SALT)
    return df.groupBy(*keys).agg(salts, *aggregates)


def join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    few_groups: bool = True,
) -> DataFrame:
    """Inner-join `df` to a DataFrame derived from its `summarize_groups` output.

    Rows whose group is missing from `groups_df` are dropped. To avoid shuffling a large `df`,
    `groups_df` is measured and broadcast if it fits. Pass `few_groups=False` to skip that check
    when there are nearly as many groups as rows.
    """
    try_broadcast = few_groups and _estimated_bytes(df) > _broadcast_limit(
        df.sparkSession
    )
    df = df.withColumn("_group", F.struct(*keys))
    groups_df = groups_df.withColumn("_group", F.struct(*keys)).drop(*keys)
    if try_broadcast:
        groups_df = materialize(groups_df)
        if fits_broadcast(groups_df.drop(_SALT)):
            return df.join(F.broadcast(groups_df.drop(_SALT)), "_group").drop("_group")
    salted_df = df.withColumn(_SALT, _salt(df, salt_cols))
    replicated_df = groups_df.withColumn(_SALT, F.explode(_SALT))
    return salted_df.join(replicated_df, ["_group", _SALT]).drop("_group", _SALT)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    demand: DataFrame | None = None,
) -> DataFrame:
    """Join an arbitrarily skewed `df` to a `lookup_df` of any size by salting the join keys.

    `df` is read a second time to find its distinct key and salt pairs. If that is expensive, pass
    a cheaper DataFrame as `demand`; it must cover all key and `salt_cols` values in `df`.
    """
    salt = _salt(df, salt_cols).alias(_SALT)
    salted_keys_df = (df if demand is None else demand).select(*keys, salt).distinct()
    replicated_df = lookup_df.join(salted_keys_df, list(keys))
    return df.select("*", salt).join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def _salt(df: DataFrame, salt_cols: Sequence[Column | str]) -> Column:
    num_salts = min(_MAX_SALTS, 2 * get_shuffle_partitions(df.sparkSession))
    return F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts)).cast("int")


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)))
