"""Eligibility filters that select cities for modelling by state, metro size and price history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import has_text
from panelcast.operators.columns import compute_once
from panelcast.operators.skew import repartition_scan, with_group_stats
from panelcast.prices.wide import WideLayout, count_prices
from panelcast.sources.scratch import materialize


@dataclass(frozen=True)
class EligibilityRules:
    """Target state and thresholds. `state_name` is used only for tables without state codes."""

    state_code: str = "TX"
    state_name: str = "Texas"
    min_months: int = 60
    min_cities: int = 3


DEFAULT_RULES = EligibilityRules()


def in_state(layout: WideLayout, rules: EligibilityRules) -> Column:
    """Check whether a row is in the target state. Codes match exactly; names ignore case."""
    if layout.state_code:
        return F.col(layout.state_code).eqNullSafe(rules.state_code)
    if layout.state_name:
        return F.upper(layout.state_name).eqNullSafe(rules.state_name.upper())
    raise ValueError(
        "The price table has no state column (state_code, State or StateName)"
    )


def in_metro(layout: WideLayout) -> Column:
    """Check whether a row has a non-blank metro. All rows pass if there is no metro column."""
    return has_text(F.col(layout.metro)) if layout.metro else F.lit(True)


def apply_thresholds(
    candidates: DataFrame, layout: WideLayout, rules: EligibilityRules
) -> DataFrame:
    """Keep rows that meet `min_months` and whose metro has at least `min_cities` such cities.

    Adds `metro_cities`, the count of distinct names among the metro's rows that meet `min_months`.
    """
    filtered = candidates.where(F.col("months_present") >= rules.min_months)
    if layout.metro is None:
        return filtered.withColumn("metro_cities", F.lit(None).cast("long"))
    city_count = F.count_distinct(layout.name).alias("metro_cities")
    with_city_counts = with_group_stats(
        filtered, [layout.metro], ["row_no"], city_count
    )
    return with_city_counts.where(F.col("metro_cities") >= rules.min_cities)


def eligible_cities(
    wide_df: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the eligible rows with all their columns, plus `months_present` and `metro_cities`.

    Month columns are scanned once: the state's rows are materialized before counting metro cities.
    """
    layout = WideLayout.of(wide_df)
    candidates = repartition_scan(wide_df, "row_no").where(
        in_state(layout, rules) & in_metro(layout)
    )
    with_month_counts = candidates.withColumn(
        "months_present", count_prices(layout.cells())
    )
    return apply_thresholds(materialize(with_month_counts), layout, rules)


def with_eligibility_reasons(
    wide_df: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Label each source row with the first rule it fails, or 'kept', and drop the month columns."""
    layout = WideLayout.of(wide_df)
    with_month_counts = materialize(_with_months_present(wide_df, layout))
    reject_reason = (
        F.when(~in_state(layout, rules), "other_state")
        .when(~in_metro(layout), "no_metro")
        .when(F.col("months_present") < rules.min_months, "short_history")
    )
    if layout.metro is None:
        return with_month_counts.withColumn("verdict", reject_reason.otherwise("kept"))
    city_count = F.count_distinct(
        F.when(reject_reason.isNull(), F.col(layout.name))
    ).alias("metro_cities")
    status = reject_reason.when(
        F.col("metro_cities") < rules.min_cities, "small_metro"
    ).otherwise("kept")
    with_city_counts = with_group_stats(
        with_month_counts, [layout.metro], ["row_no"], city_count
    )
    return with_city_counts.withColumn("verdict", status).drop("metro_cities")


def threshold_sweep(
    wide_df: DataFrame,
    month_thresholds: Sequence[int] = (36, 60, 120, 240),
    city_thresholds: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Count eligible rows and metros per state for each pair of thresholds, in a single scan."""
    layout = WideLayout.of(wide_df)
    df = _with_months_present(wide_df.where("state_code IS NOT NULL"), layout)
    df = compute_once(df, in_metro=in_metro(layout))
    is_candidate = F.col("in_metro") & (F.col("months_present") >= F.col("min_months"))
    metro_counts = (
        df.withColumn("min_months", F.explode(F.lit(list(month_thresholds))))
        .groupBy("state_code", "min_months", layout.metro)
        .agg(
            F.count_if(is_candidate).alias("survivors"),
            F.count_distinct(F.when(is_candidate, F.col(layout.name))).alias("names"),
        )
    )
    is_eligible = (F.col("survivors") > 0) & (F.col("names") >= F.col("min_cities"))
    return (
        metro_counts.withColumn("min_cities", F.explode(F.lit(list(city_thresholds))))
        .groupBy("state_code", "min_months", "min_cities")
        .agg(
            F.sum(F.when(is_eligible, F.col("survivors")).otherwise(0)).alias(
                "rows_kept"
            ),
            F.count_if(is_eligible).alias("metros_kept"),
        )
    )


def _with_months_present(wide_df: DataFrame, layout: WideLayout) -> DataFrame:
    return wide_df.select(
        *layout.others(), count_prices(layout.cells()).alias("months_present")
    )
