"""Weighted rendezvous hashing using only built-in Spark functions.

Each shard is scored by hashing its ID with the record's key, and the record is assigned to the
shard with the lowest score. Scores are independent of the other shards, so adding a shard only
moves records into it, and removing a shard only moves the records it held.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import quoted
from panelcast.operators.ordering import OrderedGroups
from panelcast.operators.skew import get_shuffle_partitions

ShardSpec = int | Mapping[int, float]


def compute_shard_id(keys: Sequence[Column | str], shards: ShardSpec) -> Column:
    """Return each record's shard ID, given a number of equal shards or a weight per shard ID.

    A shard's expected share of the keys is proportional to its weight; with weight 0 it gets none.
    Null is a valid key. Keys are hashed as strings, so widening their type preserves assignments.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive"
        )
    active_shards = sorted(shard for shard, weight in weights.items() if weight)
    active_weights = [float(weights[shard]) for shard in active_shards]

    def score_shard(key_hash: Column, shard: Column, weight: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12)
        # The score is exponentially distributed with the weight as its rate; the lowest is chosen.
        return F.struct(
            (-F.ln((bits + 0.5) / 2.0**52) / weight).alias("wait"), shard.alias("id")
        )

    def select_shard(key_hash: Column) -> Column:
        return F.array_min(
            F.zip_with(
                F.lit(active_shards),
                F.lit(active_weights),
                partial(score_shard, key_hash),
            )
        )

    # Wrap the key hash in an array so that it is evaluated once rather than once per shard.
    return F.transform(F.array(_key_hash(keys)), select_shard)[0]["id"]


def assign_shards(
    df: DataFrame,
    keys: Sequence[str],
    shards: ShardSpec,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `shard` and `slot`, its consecutive zero-based position within the shard.

    Slots are ordered by key hash, giving a deterministic pseudorandom order. They are numbered over
    range partitions, so no task sorts a whole shard. Rows with the same key, including null, share
    a shard and get adjacent slots ordered by `tie_breakers`. Existing `shard` and `slot` columns
    are replaced, and all others are preserved. Empty input returns no rows.
    """
    sharded_df, sort_cols = _with_shard_and_sort_keys(
        df.drop("slot"), keys, shards, tie_breakers
    )
    numbered_df = (
        OrderedGroups.of(sharded_df, ["shard"], sort_cols, large=True)
        .number("place")
        .result()
    )
    return numbered_df.select("row.*", "shard", (F.col("place") - 1).alias("slot"))


def write_shards(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    shards: ShardSpec,
    tie_breakers: Sequence[str] = (),
) -> None:
    """Write a new Parquet table partitioned by shard, with rows in slot order.

    Null keys and duplicate rows are handled as in `assign_shards`. The partition column replaces
    any existing `shard` column. Empty input produces a directory with no partitions.
    """
    sharded_df, sort_cols = _with_shard_and_sort_keys(df, keys, shards, tie_breakers)
    partitioned_df = sharded_df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "shard", *sort_cols
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", *sort_cols).select(
        "row.*", "shard"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_shard_and_sort_keys(
    df: DataFrame, keys: Sequence[str], shards: ShardSpec, tie_breakers: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the rows as structs with their shard and sort keys, plus the sort column names."""
    sharded_df = df.select(
        F.struct(*map(quoted, df.drop("shard").columns)).alias("row"),
        compute_shard_id(keys, shards).alias("shard"),
        _key_hash(keys).alias("key_hash"),
        # Sort by partition ID last so that range boundaries can fall between identical rows.
        F.struct(*keys, *tie_breakers, F.spark_partition_id()).alias("tie"),
    )
    return sharded_df, ["key_hash", "tie"]


def _key_hash(keys: Sequence[Column | str]) -> Column:
    string_cols = [
        (F.col(key) if isinstance(key, str) else key).cast("string") for key in keys
    ]
    return F.xxhash64(*string_cols, *(col.isNull() for col in string_cols))
