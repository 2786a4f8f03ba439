"""Writers and readers for job output.

Each writer creates missing directories and publishes a new version that supersedes the last.
Previous versions are retained, so a failed write or a wrong path never causes data loss.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.names import quoted
from panelcast.sources import files
from panelcast.sources.summaries import build_summary_table
from panelcast.sources.versions import VersionedFolder, resolve_current_path, replacing

# Standard CSV: quotes are escaped by doubling, and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class LookupLayout:
    """A Parquet layout optimized for point lookups.

    Data is partitioned by the `folders` columns to allow partition pruning. Each partition is
    sorted by `key`, so a lookup reads one row group of at most `group_rows` rows. If the key is
    absent, the Bloom filter lets the reader skip that row group too.
    """

    folders: Sequence[str]
    key: str
    group_rows: int = 65_536

    def write(self, rows: DataFrame, folder: str) -> int:
        """Write rows to a new directory and return the row count."""
        options = {
            "parquet.block.row.count.limit": self.group_rows,
            # Parquet omits the Bloom filter for fully dictionary-encoded columns.
            f"parquet.enable.dictionary#{self.key}": False,
            f"parquet.bloom.filter.enabled#{self.key}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": max(2 * self.group_rows, 1024),
        }
        sorted_df = rows.orderBy(*self.folders, self.key)
        row_count = _write(sorted_df, folder, "parquet", self.folders, **options)
        # Save the schema so that empty tables keep their columns and partition columns keep
        # their position when read back.
        schema_file = files.join_path(folder, _SCHEMA_FILE)
        files.write_text(rows.sparkSession, schema_file, rows.schema.json())
        return row_count


def write_parquet(
    rows: DataFrame, path: str, layout: LookupLayout | None = None
) -> int:
    """Write a table as Parquet and return its row count."""
    with replacing(rows.sparkSession, path) as draft_dir:
        return (
            layout.write(rows, draft_dir)
            if layout
            else _write(rows, draft_dir, "parquet")
        )


def write_csv(rows: DataFrame, path: str) -> int:
    """Write a table as CSV files, each with a header, and return its row count."""
    # Quote single-column output, or a whitespace-only value would become a blank line.
    is_single_column = len(rows.columns) == 1
    with replacing(rows.sparkSession, path) as draft_dir:
        return _write(rows, draft_dir, "csv", quoteAll=is_single_column, **_CSV_DIALECT)


def write_lines(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> int:
    """Write one string column as text, partitioned by `folders`, and return the line count."""
    with replacing(rows.sparkSession, path) as draft_dir:
        return _write(rows, draft_dir, "text", folders)


def read_parquet(
    spark: SparkSession, path: str, description: str = "the table"
) -> DataFrame:
    """Read a job's current Parquet output, or any other Parquet file or directory."""
    current_path = resolve_current_path(spark, path, description)
    schema_json = files.read_text(spark, files.join_path(current_path, _SCHEMA_FILE))
    if schema_json is None:
        return spark.read.parquet(current_path)
    schema = StructType.fromJson(json.loads(schema_json))
    return (
        spark.read.schema(schema)
        .parquet(current_path)
        .select(*map(quoted, schema.names))
    )


def list_versions(spark: SparkSession, output_path: str) -> DataFrame:
    """List the directories of an output's 'current', 'earlier' and 'abandoned' versions."""
    files.require_input(spark, output_path, "the output")
    output = VersionedFolder(spark, output_path)
    records = [
        {
            "version_no": version.number,
            "state": "current" if version.is_current else "earlier",
            "folder": version.folder,
        }
        for version in reversed(output.versions())
    ]
    records += [
        {"state": "abandoned", "folder": draft} for draft in output.abandoned_drafts()
    ]
    return build_summary_table(
        spark, records, "version_no int, state string, folder string"
    )


def _write(
    rows: DataFrame,
    folder: str,
    file_format: str,
    folders: Sequence[str] = (),
    **options: object,
) -> int:
    observation = Observation()
    observed_df = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed_df.write.save(
        folder, file_format, partitionBy=list(folders) or None, **options
    )
    return observation.get["rows"]
