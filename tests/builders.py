"""Builders for small test tables. All names and numbers are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_REGION_FIELDS = (
    "row_no bigint, region_id bigint, region_name string, state_code string, state_name string,"
    " metro string, county_name string"
)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def save(table: pa.Table, path: Path) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def city(
    name: str | None, prices: Mapping[str, float], **overrides: object
) -> dict[str, object]:
    """Build a row for `make_wide_table`, defaulting to state "TX" and metro "North"."""
    monthly_prices = {
        "m_" + label.replace("-", "_"): price for label, price in prices.items()
    }
    return {
        "region_name": name,
        "state_code": "TX",
        "metro": "North",
        **monthly_prices,
        **overrides,
    }


def make_wide_table(cities: Sequence[Mapping[str, object]], years: range) -> pa.Table:
    month_fields = [
        f"m_{year}_{month:02d} double" for year in years for month in range(1, 13)
    ]
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(", ".join([_REGION_FIELDS, *month_fields]))
    )
    rows = [
        {"row_no": i, "region_id": 100 + i, **row}
        for i, row in enumerate(cities, start=1)
    ]
    return pa.Table.from_pylist(rows, arrow_schema)


def make_constant_growth_prices(
    start_price: float, growth_rate: float, years: range
) -> dict[str, float]:
    """Return monthly prices with a constant annual growth rate, rounded to whole dollars."""
    return {
        f"{year}-{month:02d}": float(
            round(start_price * (1 + growth_rate) ** (year - years[0] + month / 12))
        )
        for year in years
        for month in range(1, 13)
    }


def make_file_lines(files: Mapping[str, Sequence[str]]) -> list[tuple[str, int, str]]:
    return [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
