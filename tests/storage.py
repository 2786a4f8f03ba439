"""Test helpers for locating job outputs and collecting scan and shuffle metrics."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.versions import resolve_current_path


def current(output: Path | str) -> Path:
    """Return the local directory of an output's current version."""
    return Path(
        resolve_current_path(SparkSession.active(), str(output)).removeprefix("file:")
    )


@dataclass(frozen=True)
class ScanMetrics:
    """A query's result rows, with the number of files and rows it scanned in one directory."""

    result: list
    files: int
    rows: int


def collect_scan_metrics(df: DataFrame, directory: Path) -> ScanMetrics:
    """Run a query and sum the metrics of its file scans under `directory`."""
    rows = df.collect()
    scans = [
        node.metrics()
        for node in _iter_plan_nodes(df, "FileSourceScanExec")
        if str(directory) in node.relation().location().rootPaths().toString()
    ]
    counts = (
        sum(scan.apply(n).value() for scan in scans)
        for n in ("numFiles", "numOutputRows")
    )
    return ScanMetrics(rows, *counts)


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[list[str], int]]:
    """Run a query and return the column names and row count of each shuffle."""
    df.collect()
    return [
        (
            list(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in _iter_plan_nodes(df, "ShuffleExchangeExec")
    ]


def record_shuffles(
    spark: SparkSession, patch: pytest.MonkeyPatch
) -> list[tuple[list[str], int]]:
    """Return a list that accumulates shuffle metrics for each DataFrame later checkpointed or upserted."""
    df_class, recorded = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    apply = KeyedTable.apply

    def record_metrics(df: DataFrame) -> DataFrame:
        recorded.extend(collect_shuffle_metrics(df))
        return df

    patch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_metrics(df)))
    patch.setattr(
        KeyedTable,
        "apply",
        lambda table, name, df: apply(table, name, record_metrics(df)),
    )
    return recorded


def _iter_plan_nodes(df: DataFrame, target_type: str) -> Iterator:
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == target_type:
            yield node
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
