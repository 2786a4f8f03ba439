"""CSV column type inference over all values rather than a sample.

Each partition counts a column's non-missing, numeric and integer values. The counts can be merged
in any order, so the inferred type doesn't depend on where a nonconforming value appears.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.csv_text import is_present
from panelcast.functions.names import quoted
from panelcast.functions.numbers import to_integer, to_number


def describe_columns(records: DataFrame, tables: DataFrame, key: str) -> DataFrame:
    """Return `column_name`, `column_type`, `present` and `total` per table and 1-based `column_no`.

    `tables` holds each `key` with its column `names` and `data_lines` count; `records` holds the
    key and each record's `cells`. A column is 'bigint' if every value is a 64-bit integer, and
    'double' if every value is numeric or missing. Otherwise, or if the table is empty, it is
    'string' and its total is null.
    """
    cell = F.col("cell")
    counts = (
        records.select(key, F.posexplode("cells").alias("place", "cell"))
        .where(is_present(cell))
        .select(
            key,
            "place",
            to_number(cell).alias("number"),
            to_integer(cell).alias("integer"),
        )
        .groupBy(key, "place")
        .agg(F.count("*"), F.count("number"), F.count("integer"), F.sum("number"))
        .toDF(key, "place", "present", "numbers", "integers", "total")
    )
    columns = tables.select(
        key, "data_lines", F.posexplode("names").alias("place", "column_name")
    )
    is_string = F.expr("data_lines = 0 OR numbers < present")
    is_integer = F.expr("integers = data_lines")
    return (
        columns.join(counts, [key, "place"], "left")
        .fillna(0, ["present", "numbers", "integers"])
        .select(
            key,
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            F.when(is_string, "string").when(is_integer, "bigint").otherwise("double"),
            "present",
            F.when(~is_string, F.col("total")),
        )
        .toDF(key, "column_no", "column_name", "column_type", "present", "total")
    )


def build_cast_expressions(names: Sequence[str], types: Sequence[str]) -> list[str]:
    """Build SQL expressions that cast `cells` to named, typed columns; failed casts yield null."""

    def cast_cell(index: int, dtype: str) -> str:
        cast_expr = f"try_cast(get(cells, {index}) AS {dtype})"
        return f"nanvl({cast_expr}, NULL)" if dtype == "double" else cast_expr

    columns = enumerate(zip(names, types, strict=True))
    return [
        f"{cast_cell(index, dtype)} AS {quoted(name)}"
        for index, (name, dtype) in columns
    ]
