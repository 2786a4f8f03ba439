"""Year-end prices: each year's last valid monthly price, with ties broken by highest `row_no`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import city_key
from panelcast.functions.numbers import is_finite, is_finite_sql
from panelcast.operators.columns import compute_once
from panelcast.prices.eligibility import (
    DEFAULT_RULES,
    EligibilityRules,
    apply_thresholds,
    in_metro,
    in_state,
)
from panelcast.prices.wide import WideLayout, count_prices, pack_price_series, year_at
from panelcast.sources.scratch import materialize


def summarize_rows(wide_df: DataFrame) -> DataFrame:
    """Replace the month columns with `months_present` and one `year_ends` entry per year.

    This reduces the price data by a factor of twelve before any shuffle.
    """
    years = WideLayout.of(wide_df).years
    year_ends = F.expr(
        f"transform(sequence(0, {12 * len(years) - 12}, 12), start -> {_last_price_sql('start')})"
    )
    return (
        pack_price_series(wide_df)
        .withColumns(
            {"months_present": count_prices(F.col("prices")), "year_ends": year_ends}
        )
        .drop("prices")
    )


def eligible_summaries(
    wide_df: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Apply `summarize_rows` to eligible rows and add `city_norm`, scanning the wide table once."""
    layout = WideLayout.of(wide_df)
    candidates = summarize_rows(
        wide_df.where(in_state(layout, rules) & in_metro(layout))
    )
    normalized = candidates.withColumn("city_norm", city_key(layout.name))
    return apply_thresholds(materialize(normalized), layout, rules)


def merge_year_ends(
    summaries: DataFrame, years: Sequence[int], key_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `month`, `row_no`, `price_level` and `carry` columns per key and year with a price.

    All years are aggregated in a single row. This shuffles one row per key and map task regardless
    of how many source rows share the key, and leaves the result partitioned for windows by key.
    """
    carry_sql = "".join(f", {name}" for name in carry)
    year_end_aggs = [
        f"max(if(year_ends[{i}] IS NULL, NULL, struct(year_ends[{i}].month AS month,"
        f" row_no, year_ends[{i}].price_level AS price_level{carry_sql})))"
        for i in range(len(years))
    ]
    return (
        summaries.groupBy(key_col)
        .agg(F.expr(f"array({', '.join(year_end_aggs)})").alias("winners"))
        .selectExpr(key_col, "posexplode_outer(winners) AS (slot, winner)")
        .where("winner IS NOT NULL")
        .select(key_col, year_at(years, "slot").alias("year"), "winner.*")
    )


def city_year_ends(
    wide_df: DataFrame,
    rules: EligibilityRules = DEFAULT_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute year-end prices for eligible cities by `city_norm`, merging same-name cities."""
    summaries = eligible_summaries(wide_df, rules).where("city_norm <> ''")
    return merge_year_ends(summaries, WideLayout.of(wide_df).years, "city_norm", carry)


def region_year_ends(wide_df: DataFrame) -> DataFrame:
    """Compute year-end prices for all rows by `region_id`, keeping same-name cities separate."""
    return merge_year_ends(
        summarize_rows(wide_df), WideLayout.of(wide_df).years, "region_id"
    )


def panel_year_ends(panel: DataFrame) -> DataFrame:
    """Compute year-end prices by `city_norm` from a long-format panel."""
    valid_prices = panel.where(is_finite(F.col("zhvi")) & (F.col("city_norm") != ""))
    # The label's digits order the columns within a year. Casting them to int allows a hash
    # aggregate, which reduces each source row to its year ends before merging same-name cities.
    digits = F.rpad(
        F.replace(F.substring("month_label", 6, 5), F.lit("-"), F.lit("")), 4, "0"
    )
    period = F.coalesce(
        digits.try_cast("int"), F.substring(digits, 1, 2).try_cast("int") * 100
    )
    row_year_ends = valid_prices.groupBy("city_norm", "year", "row_no").agg(
        F.max(period).alias("period"), F.max_by("zhvi", period).alias("zhvi")
    )
    return row_year_ends.groupBy("city_norm", "year").agg(
        F.max_by("zhvi", F.struct("period", "row_no")).alias("price_level")
    )


def last_prices(yearly_df: DataFrame) -> DataFrame:
    """Reduce each row's twelve monthly `prices` to the last valid `month` and `price_level`."""
    df = compute_once(yearly_df, year_end=F.expr(_last_price_sql("0")))
    return (
        df.where("year_end IS NOT NULL")
        .select("*", "year_end.*")
        .drop("prices", "year_end")
    )


def _last_price_sql(start_index: str) -> str:
    """Build SQL selecting the last finite value of the twelve `prices` from `start_index`."""
    price_exprs = {
        month: f"prices[{start_index} + {month - 1}]" for month in range(12, 0, -1)
    }
    when_clauses = [
        f"WHEN {is_finite_sql(price)} THEN struct({month} AS month, {price} AS price_level)"
        for month, price in price_exprs.items()
    ]
    return f"CASE {' '.join(when_clauses)} END"
