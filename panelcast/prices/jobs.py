"""Entry points for the price stages. Each reads stored input and overwrites its output."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.headed_lines import write_file_report
from panelcast.operators.side_by_side import (
    Outcomes,
    try_map_concurrently,
    map_concurrently,
)
from panelcast.prices.annual import panel_year_ends
from panelcast.prices.eligibility import (
    DEFAULT_RULES,
    EligibilityRules,
    eligible_cities,
)
from panelcast.prices.exports import eligible_records, export_layouts
from panelcast.prices.matrices import matrix_path, read_matrix, store_matrix
from panelcast.prices.panel import to_panel
from panelcast.prices.snapshots import HORIZONS, LABEL, MATRIX_COLUMNS, snapshots
from panelcast.prices.wide import WideLayout, read_wide
from panelcast.sources import files
from panelcast.sources.csv_files import read_csv, read_records
from panelcast.sources.outputs import (
    read_parquet,
    write_csv,
    write_lines,
    write_parquet,
)
from panelcast.sources.scratch import materialize
from panelcast.sources.text_files import TextFiles
from panelcast.sources.typed_import import import_files

logger = logging.getLogger(__name__)

_MATRIX_FIELDS = (
    "city_norm string, snapshot_year int, price_level double, price_momentum_3y double"
)
_LINES_PER_CHUNK = 250_000


def filter_prices(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: EligibilityRules = DEFAULT_RULES,
    one_line_records: bool = False,
) -> int:
    """Write a wide table's eligible rows as CSV with all source columns; return the row count.

    The input is Parquet or CSV. Large CSV files are read in parallel. With `one_line_records`,
    quoted line breaks are an error, which avoids the scan needed to detect them.
    """
    files.require_disjoint_paths(spark, output_path, input_path)
    wide_df = read_wide(spark, input_path, one_line_records=one_line_records)
    if WideLayout.of(wide_df).metro is None:
        logger.warning(
            "%s has no metro column, so both metro rules are skipped", input_path
        )
    return store_eligible(eligible_cities(wide_df, rules), output_path)


def store_eligible(eligible_df: DataFrame, output_path: str) -> int:
    """Write the source columns of `eligible_cities` as CSV and return the row count."""
    row_count = write_csv(
        eligible_df.drop("months_present", "metro_cities"), output_path
    )
    logger.info("Wrote %d eligible rows to %s", row_count, output_path)
    return row_count


def filter_exports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: EligibilityRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Filter raw CSV exports, preserving each file's header.

    Rejected files and files without a Metro column are listed in a table at
    `<output_path>_report`. With `strict`, a rejected file fails the job.
    """
    files.require_disjoint_paths(spark, output_path, input_path)
    return store_filtered_exports(
        read_records(spark, input_path), output_path, rules, strict
    )


def store_filtered_exports(
    lines: DataFrame,
    output_path: str,
    rules: EligibilityRules = DEFAULT_RULES,
    strict: bool = False,
    lines_per_chunk: int = _LINES_PER_CHUNK,
) -> DataFrame:
    """Write each file's header and eligible lines unchanged, and return the eligible records.

    Large files are written in parallel, as one CSV file per `file_path=.../chunk=...` partition.
    """
    layouts = materialize(export_layouts(lines))
    warning = F.when(
        F.col("metro_at").isNull(), "no Metro column, so the metro rules are skipped"
    )
    write_file_report(layouts, output_path, strict, warning)

    eligible_df = materialize(eligible_records(lines, layouts, rules))
    chunk = F.floor(F.col("line_no") / lines_per_chunk).alias("chunk")
    data_lines = eligible_df.select("file_path", chunk, "line_no", "line_text")
    chunks = data_lines.select("file_path", "chunk").distinct()
    valid_layouts = layouts.where("status = 'ok'").join(chunks, "file_path", "left")
    headers = valid_layouts.select("file_path", F.zeroifnull("chunk"), "header.*")
    keys = ["file_path", "chunk"]
    sorted_df = (
        data_lines.union(headers)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "line_no")
    )
    write_lines(sorted_df.drop("line_no"), output_path, keys)
    return eligible_df.drop("line_text")


def import_price_files(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Import a CSV file or directory with unknown schemas as one typed table per file.

    Returns each column's name, type, count and total. Rejected files are listed in a table at
    `<output_path>_report`. With `strict`, a rejected file fails the job.
    """
    files.require_disjoint_paths(spark, output_path, input_path)
    return import_files(
        TextFiles.delivered(spark, input_path, "*.csv"), output_path, strict
    )


def build_panel(
    spark: SparkSession, filtered_path: str, output_path: str, infer_types: bool = False
) -> int:
    """Write the long-format panel for a stored filtered table and return the row count.

    With `infer_types`, non-month columns containing only numbers are also read as numeric.
    """
    files.require_disjoint_paths(spark, output_path, filtered_path)
    # The filter stage already handled missing values, so preserve a city actually named 'NA'.
    wide_df = read_wide(spark, filtered_path, verbatim=True, infer_types=infer_types)
    return store_panel(wide_df, output_path)


def store_panel(wide_df: DataFrame, output_path: str) -> int:
    """Unpivot a wide table, write the panel as Parquet and return the row count."""
    row_count = write_parquet(to_panel(wide_df), output_path)
    logger.info("Wrote %d panel rows to %s", row_count, output_path)
    return row_count


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored panel."""
    return read_parquet(spark, path, "the price panel")


def build_matrices(
    spark: SparkSession,
    panel_path: str,
    matrix_dir: str,
    horizons: Sequence[int] = HORIZONS,
) -> Outcomes[int, int]:
    """Write one training matrix per horizon from a stored panel and return the row counts."""
    files.require_disjoint_paths(spark, matrix_dir, panel_path)
    return store_matrices(
        panel_year_ends(read_panel(spark, panel_path)), matrix_dir, horizons
    )


def store_matrices(
    prices: DataFrame, matrix_dir: str, horizons: Sequence[int] = HORIZONS
) -> Outcomes[int, int]:
    """Write one matrix per horizon from annual prices. A failed horizon doesn't stop the others."""
    valid = [horizon for horizon in horizons if horizon > 0]
    matrices = materialize(
        snapshots(prices, horizons=valid or horizons).select(*MATRIX_COLUMNS)
    )

    def store_horizon(horizon: int) -> int:
        if horizon not in valid:
            raise ValueError(
                f"A horizon must be a positive number of years, not {horizon}"
            )
        return store_matrix(matrices, matrix_dir, horizon)

    return try_map_concurrently(
        prices.sparkSession, store_horizon, horizons, "The matrix for horizon"
    )


def export_matrices(
    spark: SparkSession,
    matrix_dir: str,
    export_dir: str,
    horizons: Sequence[int] = HORIZONS,
) -> dict[int, int]:
    """Export stored matrices with all their columns as sorted CSV and return the row counts."""
    files.require_disjoint_paths(spark, export_dir, matrix_dir)

    def export_horizon(horizon: int) -> int:
        matrix = read_matrix(spark, matrix_dir, horizon)
        return store_sorted_csv(matrix, export_dir, [horizon])[horizon]

    return map_concurrently(spark, export_horizon, horizons)


def store_sorted_csv(
    matrices: DataFrame, export_dir: str, horizons: Sequence[int] = HORIZONS
) -> dict[int, int]:
    """Write one CSV directory per horizon, sorted by city and year across files in name order."""

    def export_horizon(horizon: int) -> int:
        matrix = matrices.where(F.col("horizon") == horizon).drop("horizon")
        renamed = matrix.withColumnRenamed(LABEL, f"{LABEL}_{horizon}y")
        return write_csv(
            renamed.orderBy("city_norm", "snapshot_year"),
            matrix_path(export_dir, horizon),
        )

    return map_concurrently(matrices.sparkSession, export_horizon, horizons)


def read_sorted_csv(
    spark: SparkSession, export_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Read exported matrices, adding each row's position within its directory as `export_no`."""

    def read_horizon(horizon: int) -> DataFrame:
        path = matrix_path(export_dir, horizon)
        label_col = f"{LABEL}_{horizon}y"
        schema = f"{_MATRIX_FIELDS}, {label_col} double"
        matrix = read_csv(
            spark, path, schema, one_line_records=True, number_as="export_no"
        )
        return matrix.withColumnRenamed(label_col, LABEL).withColumn(
            "horizon", F.lit(horizon)
        )

    return reduce(DataFrame.union, map(read_horizon, horizons))
