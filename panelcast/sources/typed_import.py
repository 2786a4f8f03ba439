"""Import CSV files with unknown schemas as typed Parquet tables, one per file.

    <output>/catalog/                    `file_path` and `table` directory of each accepted file
    <output>/<layout>/<column>=<file>/   the table for one file

Parsing and type inference run in a single plan for all files, treating headers as data. Only the
write needs a plan per *layout* (a distinct list of column names and types), and each of those plans
reads only the records of its own files.
"""

from contextlib import nullcontext
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.csv_text import null_if_missing
from panelcast.operators.columns import compute_once
from panelcast.operators.headed_lines import write_file_report
from panelcast.operators.side_by_side import run_concurrently
from panelcast.session import temporary_settings
from panelcast.sources import files
from panelcast.sources.column_types import describe_columns, build_cast_expressions
from panelcast.sources.csv_files import CsvRecords
from panelcast.sources.scratch import materialize, create_temp_path
from panelcast.sources.summaries import build_summary_table
from panelcast.sources.text_files import TextFiles
from panelcast.sources.versions import resolve_current_path, replacing

_CATALOG_DIR = "catalog"
_STAGING_SCHEMA = "label string, line_no bigint, cells array<string>"
_LAYOUTS_PER_PAGE = 64


def import_files(
    source: TextFiles, output_path: str, strict: bool = False
) -> DataFrame:
    """Publish the tables of all accepted files as one version and return a summary of every file.

    Accepted files get their `describe_columns` rows with `status` 'ok'. Rejected files get no table
    and one row with `column_no` 0 and status 'unclosed_quote' or 'empty'. They are also listed in a
    table at `<output_path>_report`, and fail the import if `strict` is set.
    """
    csv = CsvRecords.of(source)
    files_df = source.manifest.join(csv.headers, "file_path", "left").fillna(
        "empty", ["status"]
    )
    status_df = materialize(files_df.select("file_path", "status"))
    write_file_report(status_df, output_path, strict)

    accepted_df = csv.headers.where("status = 'ok'")
    columns_df = materialize(describe_columns(csv.split(), accepted_df, "file_path"))
    _write_tables(
        csv, materialize(_with_table_metadata(accepted_df, columns_df)), output_path
    )

    rejected_df = status_df.where("status <> 'ok'").selectExpr(
        "file_path", "0 AS column_no", "status"
    )
    return rejected_df.unionByName(
        columns_df.withColumn("status", F.lit("ok")), allowMissingColumns=True
    )


def get_imported_path(spark: SparkSession, output_path: str, file_name: str) -> str:
    """Return a file's Parquet directory in the latest import. Part files preserve row order."""
    current_path = resolve_current_path(spark, output_path, "the imported tables")
    catalog_df = spark.read.parquet(files.join_path(current_path, _CATALOG_DIR))
    if not (entry := catalog_df.where(F.col("file_path") == file_name).first()):
        raise FileNotFoundError(
            f"The import at {output_path} has no table for {file_name}"
        )
    return files.join_path(current_path, entry.table)


def _with_table_metadata(headers_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Add each file's column `types`, `layout` name, `label` and `table` directory."""
    sorted_cols = F.sort_array(F.collect_list(F.struct("column_no", "column_type")))
    typed_df = headers_df.join(
        columns_df.groupBy("file_path").agg(sorted_cols["column_type"].alias("types")),
        "file_path",
    )
    has_rows = F.col("data_lines") > 0
    layout = F.concat(
        F.lit("layout_"), _digest(F.to_json(F.struct("names", "types", has_rows)))
    )
    sanitized_path = F.left(
        F.regexp_replace("file_path", r"[^A-Za-z0-9._-]", "_"), F.lit(100)
    )
    label = F.concat(sanitized_path, F.lit("-"), _digest(F.col("file_path")))
    # Name the partition column after the layout so it can't collide with a data column.
    partition_dir = F.when(has_rows, F.concat("layout", F.lit("="), "label"))
    metadata_df = typed_df.withColumns(
        {"has_rows": has_rows, "layout": layout, "label": label}
    )
    return metadata_df.withColumn("table", F.concat_ws("/", "layout", partition_dir))


def _digest(text: Column) -> Column:
    return F.left(F.sha2(text, 256), F.lit(24))


def _write_tables(csv: CsvRecords, tables_df: DataFrame, output_path: str) -> None:
    spark = tables_df.sparkSession
    staging_dir = create_temp_path(tables_df.sparkSession, "typed-records")
    csv.split(tables_df).select("layout", "label", "line_no", "cells").write.parquet(
        staging_dir, partitionBy="layout"
    )
    layouts_df = tables_df.select("layout", "names", "types", "has_rows").distinct()
    with replacing(spark, output_path) as draft_dir:
        tables_df.select("file_path", "table").write.parquet(
            files.join_path(draft_dir, _CATALOG_DIR)
        )
        for batch in batched(layouts_df.toLocalIterator(), _LAYOUTS_PER_PAGE):
            run_concurrently(
                spark,
                *(
                    partial(_write_layout, spark, layout, staging_dir, draft_dir)
                    for layout in batch
                ),
            )


def _write_layout(spark: SparkSession, layout: Row, staged: str, draft: str) -> None:
    """Write the tables for one layout. Files without records share one empty table."""
    if layout.has_rows:
        layout_dir = files.join_path(staged, f"layout={layout.layout}")
        df, partition_cols = spark.read.schema(_STAGING_SCHEMA).parquet(layout_dir), [
            layout.layout
        ]
    else:
        df, partition_cols = build_summary_table(spark, [], _STAGING_SCHEMA), []
    cleaned_df = compute_once(df, cells=F.transform("cells", null_if_missing))
    exprs = build_cast_expressions(layout.names, layout.types) + [
        f"label AS {name}" for name in partition_cols
    ]

    has_case_collision = len(set(map(str.lower, layout.names))) < len(layout.names)
    case_sensitive_mode = temporary_settings(spark, {"spark.sql.caseSensitive": "true"})
    with case_sensitive_mode if has_case_collision else nullcontext():
        typed_df = cleaned_df.orderBy("label", "line_no").selectExpr(*exprs)
        typed_df.write.parquet(
            files.join_path(draft, layout.layout), partitionBy=partition_cols or None
        )
