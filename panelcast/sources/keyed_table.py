"""A merge-on-read Parquet table with idempotent batch upserts.

Each batch is written to its own directory (a part) and then committed with an empty marker file.
Write cost therefore scales with the batch rather than the table, an interrupted write leaves the
table unchanged, and a committed batch is never applied twice. Assumes a single writer at a time.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.ordering import latest_per_key
from panelcast.sources import files

DEFAULT_BUCKETS = 16

_PART_NO = "_part_no"
_BUCKET = "bucket"
_BUCKET_COUNT = "_buckets"
_MARKERS = "_applied"
_COMPACTED_MARKER = "=compacted"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key: the highest `version`, with ties broken by the latest write.

    A row for which the SQL predicate `live` isn't true is a tombstone that deletes its key. It is
    retained so that a late-arriving older version can't restore the key. Without keys, the table
    is append-only. Beyond `max_parts` parts, the newest are compacted into one to keep reads fast.

    If `bucket_by` is set to a subset of the keys, each part is partitioned by a hash bucket of
    those columns, and `matching` prunes unneeded buckets. The first write fixes the bucket count.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    live: str = "true"
    max_parts: int = 32
    bucket_by: Sequence[str] = ()
    buckets: int = DEFAULT_BUCKETS

    def has(self, batch_id: str) -> bool:
        """Return whether this batch has been committed."""
        return (
            files.count_entries(self.spark, self._markers, f"*+{_label(batch_id)}") > 0
        )

    def apply(self, batch_id: str, df: DataFrame) -> None:
        """Upsert a batch of rows with unique keys, unless it has already been committed."""
        if not self.has(batch_id):
            self._add_part(_label(batch_id), df)
            parts = self._parts_in_use()
            if len(parts) > self.max_parts:
                self._fold(parts, self._count_small(parts))

    def read(self) -> DataFrame:
        """Read the current state of the table, excluding tombstones."""
        return self._latest(self._parts_in_use()).where(self.live)

    def matching(self, lookup: DataFrame) -> DataFrame:
        """Semi-join the table to `lookup` on all lookup columns, which must include `bucket_by`."""
        buckets = lookup.agg(F.collect_set(self._bucket())).first()[0]
        df = self._latest(self._parts_in_use(), buckets).where(self.live)
        # Comparing structs makes the join null-safe.
        keys = lookup.select(F.struct("*").alias("_wanted")).distinct()
        return df.join(keys, F.struct(*lookup.columns) == F.col("_wanted"), "left_semi")

    def compact(self) -> None:
        """Compact all parts into one. The old parts are left in place for active readers."""
        parts = self._parts_in_use()
        if len(parts) > 1:
            self._fold(parts, len(parts))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted parts, which are safe to delete while no job runs."""
        in_use = {_MARKERS, _BUCKET_COUNT, *self._parts_in_use()}
        names = files.iter_names_descending(self.spark, self.path)
        return [
            files.join_path(self.path, name) for name in names if name not in in_use
        ]

    def _latest(
        self, parts: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        folders = [files.join_path(self.path, part) for part in parts]
        if buckets is not None:
            bucket_dirs = {f"{_BUCKET}={bucket}" for bucket in buckets}
            folders = [
                files.join_path(folder, name)
                for folder in folders
                for name in bucket_dirs.intersection(
                    files.list_matching_names(self.spark, folder, "*")
                )
            ]
        if not folders:
            fields = StructType.fromDDL(self.schema)
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in fields
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(f"{self.schema}, {_PART_NO} int")
        df = reader.parquet(*folders, recursiveFileLookup=True)
        if self.keys and len(parts) > 1:
            df = latest_per_key(df, self.keys, [*self.version, _PART_NO])
        return df.drop(_PART_NO)

    def _add_part(self, label: str, df: DataFrame) -> None:
        part_no = files.count_entries(self.spark, self._markers, "*") + 1
        folder = f"{part_no:09d}-{uuid.uuid4().hex}"
        df = df.select(
            *StructType.fromDDL(self.schema).names, F.lit(part_no).alias(_PART_NO)
        )
        if self.bucket_by:
            if part_no == 1:
                files.write_text(self.spark, self._bucket_count_file, str(self.buckets))
            df = df.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)
        partition_cols = [_BUCKET] if self.bucket_by else None
        df.write.parquet(files.join_path(self.path, folder), partitionBy=partition_cols)
        files.write_text(
            self.spark, files.join_path(self._markers, f"{folder}+{label}"), ""
        )

    def _bucket(self) -> Column:
        stored_count = files.read_text(self.spark, self._bucket_count_file)
        if not stored_count and self._parts_in_use():
            raise ValueError(f"The table at {self.path} was written without buckets")
        schema = StructType.fromDDL(self.schema)
        bucket_cols = [
            F.col(name).cast(schema[name].dataType) for name in self.bucket_by
        ]
        return F.pmod(
            F.xxhash64(*bucket_cols), F.lit(int(stored_count or self.buckets))
        )

    def _count_small(self, parts: Sequence[str]) -> int:
        """Return how many of the newest parts to compact, always at least two.

        Compaction extends to the oldest part that is no larger than all newer parts combined.
        A large part is thus rewritten only when that doubles its size, so write amplification
        grows logarithmically with the table's size.
        """
        sizes = [
            files.total_bytes(self.spark, files.join_path(self.path, part))
            for part in parts
        ]
        compactable = [
            size <= newer_size for size, newer_size in zip(sizes[1:], accumulate(sizes))
        ]
        return 2 + max(
            (i for i, is_small in enumerate(compactable) if is_small), default=0
        )

    def _fold(self, parts: Sequence[str], count: int) -> None:
        """Compact the newest `count` parts. The marker records the first part number it covers."""
        first_part_no = (
            _parse_part_number(parts[count]) + 1 if count < len(parts) else 1
        )
        self._add_part(
            f"{_COMPACTED_MARKER}{first_part_no}", self._latest(parts[:count])
        )

    def _parts_in_use(self) -> list[str]:
        """List the directories of committed parts not superseded by compaction, newest first."""
        parts, compacted_from = [], None
        for marker in sorted(
            files.list_matching_names(self.spark, self._markers, "*"), reverse=True
        ):
            folder, label = marker.split("+")
            if compacted_from is None or _parse_part_number(folder) < compacted_from:
                parts.append(folder)
                if label.startswith(_COMPACTED_MARKER):
                    compacted_from = int(label.removeprefix(_COMPACTED_MARKER) or 1)
        return parts

    @property
    def _bucket_count_file(self) -> str:
        return files.join_path(self.path, _BUCKET_COUNT)

    @property
    def _markers(self) -> str:
        return files.join_path(self.path, _MARKERS)


def _label(batch_id: str) -> str:
    return quote(batch_id, safe="")


def _parse_part_number(part: str) -> int:
    return int(part.partition("-")[0])
