"""Data quality checks for price issues that would otherwise silently affect features and labels.

Each series is checked within its own row, so gaps and jumps are detected without a shuffle. A cheap
comparison with the previous month filters out most values; only the rest need a longer lookback.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import month_label
from panelcast.functions.numbers import is_finite
from panelcast.operators.columns import compute_once
from panelcast.operators.skew import repartition_scan
from panelcast.prices.annual import eligible_summaries, merge_year_ends
from panelcast.prices.eligibility import DEFAULT_RULES, EligibilityRules
from panelcast.prices.wide import WideLayout, count_prices, pack_price_series, year_at
from panelcast.sources.scratch import materialize


def series_gaps(wide_df: DataFrame) -> DataFrame:
    """Find runs of missing months between two prices and count the full calendar years in each."""
    years = WideLayout.of(wide_df).years
    slot = F.col("slot")
    is_consecutive = _month_index(slot, years) == _month_index(slot - 1, years) + 1
    has_previous_month = is_consecutive & is_finite(F.col("month_before"))
    gaps = compute_once(
        _priced_cells(wide_df).where(~has_previous_month.eqNullSafe(True)),
        start=_month_index(_last_slot_before(is_finite), years) + 1,
        stop=_month_index(slot, years),
    )
    start, stop = F.col("start"), F.col("stop")
    return gaps.where(start.isNotNull()).select(
        "row_no",
        "region_id",
        _label(start).alias("gap_start"),
        _label(stop - 1).alias("gap_end"),
        (stop - start).alias("gap_months"),
        F.expr("int(greatest(stop div 12 - (start + 11) div 12, 0))").alias(
            "years_lost"
        ),
    )


def suspect_cells(wide_df: DataFrame, jump_factor: float = 2.0) -> DataFrame:
    """Find non-positive prices, and rises or drops beyond `jump_factor` from the last positive one.

    `year_end` flags values that would be used as the annual price.
    """
    years = WideLayout.of(wide_df).years
    price = F.col("zhvi")

    def is_jump_from(baseline: Column) -> Column:
        return (price > baseline * jump_factor) | (price < baseline / jump_factor)

    prev_month_price = F.col("month_before")
    is_stable = (
        (price > 0) & _is_positive(prev_month_price) & ~is_jump_from(prev_month_price)
    )
    candidates = compute_once(
        _priced_cells(wide_df).where(~is_stable.eqNullSafe(True)),
        previous_price=F.get("prices", _last_slot_before(_is_positive)),
        year_end=count_prices(F.expr("slice(prices, slot + 2, 11 - slot % 12)")) == 0,
    )
    reason = F.when(price <= 0, "non_positive").when(
        is_jump_from(F.col("previous_price")), "jump"
    )
    return candidates.select(
        "row_no",
        _label(_month_index(F.col("slot"), years)).alias("month_label"),
        "zhvi",
        "previous_price",
        reason.alias("reason"),
        "year_end",
    ).where("reason IS NOT NULL")


def key_collisions(
    wide_df: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Find city keys shared by multiple regions and count the regions supplying annual prices."""
    summaries = materialize(eligible_summaries(wide_df, rules).where("city_norm <> ''"))
    collisions = (
        summaries.groupBy("city_norm")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_distinct("region_id").alias("regions"),
            F.count_distinct("region_name").alias("spellings"),
            F.count_distinct("metro").alias("metros"),
        )
        .where("regions > 1")
    )
    year_ends = merge_year_ends(
        summaries, WideLayout.of(wide_df).years, "city_norm", ["region_id"]
    )
    counts = year_ends.groupBy("city_norm").agg(
        F.count_distinct("region_id").alias("regions_used")
    )
    return collisions.join(counts, "city_norm", "left").fillna(0, ["regions_used"])


def _priced_cells(wide_df: DataFrame) -> DataFrame:
    cells = pack_price_series(repartition_scan(wide_df, "row_no")).select(
        "row_no",
        "region_id",
        "prices",
        F.posexplode_outer("prices").alias("slot", "zhvi"),
    )
    return cells.where(is_finite(F.col("zhvi"))).withColumn(
        "month_before", F.expr("get(prices, slot - 1)")
    )


def _is_positive(price: Column) -> Column:
    return (price > 0) & is_finite(price)


def _last_slot_before(predicate: Callable[[Column], Column]) -> Column:
    preceding = F.slice("prices", F.lit(1), F.col("slot"))
    return F.array_max(
        F.transform(preceding, lambda price, slot: F.when(predicate(price), slot))
    )


def _month_index(slot: Column, years: Sequence[int]) -> Column:
    """Convert an index in a packed series to the number of months since January of year 0."""
    return 12 * year_at(years, F.floor(slot / 12).cast("int")) + slot % 12


def _label(month_index: Column) -> Column:
    return month_label(F.floor(month_index / 12), month_index % 12 + 1)
