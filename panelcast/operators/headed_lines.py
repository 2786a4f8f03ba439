"""Parsing of raw lines from many CSV files, each with its own header.

The input has `file_path`, `line_no` and `line_text`, plus an optional `fault` that marks a file
as invalid. Headers are parsed once per file and handled as data, so the query plan does not grow
with the number of files.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.csv_text import parse_header, split_csv_line
from panelcast.operators.columns import compute_once
from panelcast.operators.side_by_side import run_concurrently
from panelcast.operators.skew import join_groups, repartition_scan, summarize_groups
from panelcast.sources.outputs import write_parquet

logger = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 20


class RejectedFilesError(ValueError):
    """Raised in strict mode when any input file is rejected."""


def file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its `header`, column `names`, `data_lines` count and `fault`."""
    fault = (
        F.col("fault") if "fault" in lines_df.columns else F.lit(None).cast("string")
    )
    headers_df = summarize_groups(
        lines_df,
        ["file_path"],
        [_line_bucket()],
        F.min(F.struct("line_no", "line_text")).alias("header"),
        F.expr("count_if(line_text <> '')").alias("data_lines"),
        F.max(fault).alias("fault"),
    )
    return compute_once(
        headers_df, names=parse_header(F.col("header.line_text"))
    ).withColumn("data_lines", F.expr("data_lines - int(header.line_text <> '')"))


def file_records(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return the non-empty data lines of valid files, split into `fields`.

    `layouts_df` is the `file_headers` output for the same lines, plus a `status` ('ok' for a valid
    file) and any other per-file metadata the records need, such as column positions.
    """
    valid_files_df = layouts_df.where("status = 'ok'").drop("names", "status", "fault")
    repartitioned_df = repartition_scan(lines_df, "file_path", "line_no")
    joined_df = join_groups(
        repartitioned_df, valid_files_df, ["file_path"], [_line_bucket()]
    )
    records_df = joined_df.where("line_no > header.line_no AND line_text <> ''")
    return compute_once(records_df, fields=split_csv_line(F.col("line_text")))


def report_path_for(output_path: str) -> str:
    """Return the path of a job's input file report, a sibling of its output path."""
    return output_path.rstrip("/") + "_report"


def write_file_report(
    layouts_df: DataFrame, output_path: str, strict: bool, warning: Column | None = None
) -> None:
    """Write a report row for each rejected file and each valid file that has a `warning`.

    The report has `file_path`, `refused` and `reason`; only its first rows are logged. With
    `strict`, a rejected file raises `RejectedFilesError` after the report is written.
    """
    is_rejected = F.col("status") != "ok"
    reason = F.when(is_rejected, F.col("status")).otherwise(warning)
    report_df = layouts_df.select(
        "file_path", is_rejected.alias("refused"), reason.alias("reason")
    )
    report_df, path = report_df.where("reason IS NOT NULL"), report_path_for(
        output_path
    )
    file_count, preview = run_concurrently(
        layouts_df.sparkSession,
        lambda: write_parquet(report_df, path),
        lambda: report_df.orderBy(F.desc("refused"), "file_path").take(
            _MAX_LOGGED_FILES
        ),
    )
    for row in preview:
        logger.warning(
            "%s %s: %s", "Refused" if row.refused else "Used", row.file_path, row.reason
        )
    if file_count:
        logger.warning("%s lists all %d files that need attention", path, file_count)
    if strict and preview and preview[0].refused:
        raise RejectedFilesError(
            f"Refused {preview[0].file_path} ({preview[0].reason}); see {path}"
        )


def _line_bucket() -> Column:
    # Salting by line range spreads a large file across tasks without replicating a small file's
    # layout.
    return F.expr("line_no div 256")
