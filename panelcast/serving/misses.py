"""Diagnose why valid requests return 'not_found', to show what is needed to serve them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.places.matching import closest_keys, distinct_keys
from panelcast.prices.annual import city_year_ends
from panelcast.prices.eligibility import DEFAULT_RULES, EligibilityRules
from panelcast.prices.wide import WideLayout
from panelcast.serving.requests import prepare_predict_requests
from panelcast.sources.scratch import materialize


def explain_misses(
    requests: DataFrame, wide: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Count unmatched 'predict' requests by city key and the first applicable `reason`.

    - 'unknown_city': the key is not in the source. `likely_city` is the best fuzzy match, if any.
    - 'not_eligible': the city is in the source, but the eligibility filter drops it.
    - 'no_price': the city has no price in the requested year.
    - 'outcome_unknown': it has no price at the end of the horizon, so the feature matrices
      exclude the requested year.
    """
    request_counts = (
        prepare_predict_requests(requests)
        .where("fault IS NULL")
        .groupBy("city_norm", "snapshot_year", "horizon")
        .agg(F.count("*").alias("requests"))
    )
    annual = city_year_ends(wide, rules)
    years_by_city = annual.groupBy("city_norm").agg(
        F.collect_list("year").alias("years")
    )
    reason = (
        F.when(F.col("years").isNull(), "not_eligible")
        .when(F.expr("NOT array_contains(years, snapshot_year)"), "no_price")
        .when(
            F.expr("NOT array_contains(years, snapshot_year + horizon)"),
            "outcome_unknown",
        )
    )
    miss_counts = materialize(
        request_counts.join(years_by_city, "city_norm", "left")
        .groupBy("city_norm", reason.alias("reason"))
        .agg(F.sum("requests").alias("requests"))
        .where("reason IS NOT NULL")
    )
    unknown_cities = closest_keys(
        miss_counts.where("reason = 'not_eligible'").select("city_norm"),
        distinct_keys(wide.select(WideLayout.of(wide).name)),
    )
    return miss_counts.join(unknown_cities, "city_norm", "left").selectExpr(
        "city_norm",
        "if(candidates IS NULL, reason, 'unknown_city') AS reason",
        "requests",
        "if(city_norm = '', NULL, match_norm) AS likely_city",
    )
