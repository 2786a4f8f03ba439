"""Wide price tables: one row per source line, one column per month.

Hundreds of columns exceed the whole-stage code generation limit, so the jobs first pack each row's
months into a single array and operate on that.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from panelcast.functions.csv_text import null_if_missing
from panelcast.functions.names import quoted
from panelcast.functions.numbers import is_finite, is_finite_sql, to_number
from panelcast.operators.columns import compute_once
from panelcast.sources.csv_files import read_csv
from panelcast.sources.tables import HOME_VALUES, is_parquet_input
from panelcast.sources.text_files import number_in_file_order

_STORED_MONTH = re.compile(r"m_([0-9]{4})_([0-9]{2})")
_EXPORTED_MONTH = re.compile(r"[0-9]{4}-[0-9]{2}")
_ID_COLUMNS = {"row_no", "region_id"}
_NAME_COLUMNS = ("region_name", "RegionName")


@dataclass(frozen=True)
class WideLayout:
    """The month, region name and location columns of a wide table.

    Supports both the stored column names (`region_name`, `m_2000_01`) and those in the publisher's
    exports (`RegionName`, `2000-01` or `2000-01-31`).
    """

    month_labels: dict[str, str]
    other_columns: list[str]

    @classmethod
    def of(cls, wide_df: DataFrame) -> Self:
        """Infer the layout from column names. Raise ValueError if there are no month columns."""
        labels = _month_labels(wide_df.columns)
        if not labels:
            raise ValueError(
                "The price table has no month columns (m_YYYY_MM or YYYY-MM)"
            )
        return cls(labels, [name for name in wide_df.columns if name not in labels])

    @property
    def has_names(self) -> bool:
        """Whether the table has a city name column."""
        return self._first_of(*_NAME_COLUMNS) is not None

    @property
    def name(self) -> str:
        """The city name column."""
        column = self._first_of(*_NAME_COLUMNS)
        if column is None:
            raise ValueError(
                "The price table has no name column (region_name or RegionName)"
            )
        return column

    @property
    def state_code(self) -> str | None:
        """The state code column, if any."""
        return self._first_of("state_code", "State")

    @property
    def state_name(self) -> str | None:
        """The full state name column, if any."""
        return self._first_of("state_name", "StateName")

    @property
    def metro(self) -> str | None:
        """The metro area column, if any."""
        return self._first_of("metro", "Metro")

    @property
    def years(self) -> list[int]:
        """The sorted years that have a month column. They need not be consecutive."""
        return sorted({int(label[:4]) for label in self.month_labels.values()})

    def others(self) -> list[str]:
        """Return the non-month column names, quoted for `select`."""
        return [quoted(name) for name in self.other_columns]

    def cells(self) -> Column:
        """Return the month columns as an array, in schema order."""
        return F.expr(f"array({', '.join(map(quoted, self.month_labels))})").cast(
            "array<double>"
        )

    def series(self) -> Column:
        """Return an array of twelve prices per year in `years`, with nulls for missing columns."""
        columns = {
            label[:7]: quoted(column) for column, label in self.month_labels.items()
        }
        all_months = [
            f"{year:04d}-{month:02d}" for year in self.years for month in range(1, 13)
        ]
        if len(columns.keys() & all_months) < len(self.month_labels):
            raise ValueError(
                "The month columns must be distinct months of the calendar"
            )
        elements_sql = ", ".join(columns.get(month, "NULL") for month in all_months)
        return F.expr(f"array({elements_sql})").cast("array<double>")

    def _first_of(self, *candidates: str) -> str | None:
        return next((name for name in candidates if name in self.other_columns), None)


def _month_labels(columns: Sequence[str]) -> dict[str, str]:
    stored_matches = {name: _STORED_MONTH.fullmatch(name) for name in columns}
    return (
        {
            name: "-".join(match.groups())
            for name, match in stored_matches.items()
            if match
        }
        or {name: name for name in columns if _EXPORTED_MONTH.fullmatch(name)}
        or {name: name for name in columns if _EXPORTED_MONTH.match(name)}
    )


def count_prices(prices: Column) -> Column:
    """Count the finite values in an array."""
    return F.size(F.filter(prices, is_finite))


def pack_price_series(wide_df: DataFrame) -> DataFrame:
    """Replace the month columns with a `prices` array starting in January of the first year."""
    layout = WideLayout.of(wide_df)
    return wide_df.select(*layout.others(), layout.series().alias("prices"))


def year_at(years: Sequence[int], index: Column | str) -> Column:
    """Return the year at a zero-based index of `WideLayout.years`, or null if out of bounds."""
    return F.get(_year_array(years), index)


def split_years(packed: DataFrame, years: Sequence[int]) -> DataFrame:
    """Explode packed series into one row per `year`, with its twelve months in `prices`."""
    df = packed.select("*", F.posexplode(_year_array(years)).alias("_place", "year"))
    return df.withColumn("prices", F.expr("slice(prices, _place * 12 + 1, 12)")).drop(
        "_place"
    )


def _year_array(years: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, years))})")


def merge_years(df: DataFrame, key: str) -> DataFrame:
    """Merge `split_years` rows per key and year, taking each month's last finite price by row."""
    month_exprs = [
        f"max_by(prices[{slot}], if({is_finite_sql(f'prices[{slot}]')}, row_no, NULL))"
        for slot in range(12)
    ]
    return df.groupBy(key, "year").agg(
        F.expr(f"array({', '.join(month_exprs)})").alias("prices")
    )


def split_months(df: DataFrame) -> DataFrame:
    """Explode `merge_years` rows into non-null months: zero-based `slot`, `month_label`, `zhvi`."""
    suffixes = ", ".join(f"'-{month:02d}'" for month in range(1, 13))
    return (
        df.withColumn("month_label", F.lpad(F.col("year").cast("string"), 4, "0"))
        .selectExpr("*", "posexplode_outer(prices) AS (slot, zhvi)")
        .where("zhvi IS NOT NULL")
        .withColumn("month_label", F.expr(f"month_label || array({suffixes})[slot]"))
    )


def read_wide(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    verbatim: bool = False,
    one_line_records: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read a wide table from Parquet or CSV, with numeric month columns.

    For CSV, unparseable prices become null, as do missing-value tokens unless `verbatim` is set.
    The other options are passed to `read_csv`. Adds `row_no` if it is absent, since later rows
    take precedence over earlier ones.
    """
    if is_parquet_input(spark, path, "the price table"):
        df = HOME_VALUES.read(spark, path)
        return df if "row_no" in df.columns else number_in_file_order(df, "row_no")
    raw_df = read_csv(spark, path, schema, one_line_records, "row_no", infer_types)
    return _convert_text(raw_df, verbatim)


def _convert_text(df: DataFrame, verbatim: bool) -> DataFrame:
    layout = WideLayout.of(df)
    string_cols = {field.name for field in df.schema if field.dataType == StringType()}
    conversions = {name: F.col(name).cast("long") for name in _ID_COLUMNS & string_cols}
    if not verbatim:
        attribute_cols = string_cols.intersection(layout.other_columns) - _ID_COLUMNS
        conversions |= {
            name: null_if_missing(F.col(quoted(name))) for name in attribute_cols
        }
    int_cols = {
        name for name, dtype in df.dtypes if dtype == "bigint"
    } & layout.month_labels.keys()
    conversions |= {name: F.col(quoted(name)).cast("double") for name in int_cols}
    unparsed_cols = [name for name in layout.month_labels if name in string_cols]
    if not unparsed_cols:
        return df.withColumns(conversions)
    raw_values = F.expr(f"array({', '.join(map(quoted, unparsed_cols))})")
    parsed = compute_once(
        df.withColumns(conversions), _numbers=F.transform(raw_values, to_number)
    )
    exprs = {
        name: f"_numbers[{idx}] AS {quoted(name)}"
        for idx, name in enumerate(unparsed_cols)
    }
    return parsed.selectExpr(*[exprs.get(name, quoted(name)) for name in df.columns])
