"""City name normalization, source coverage and fuzzy matching."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import city_key, search_key
from panelcast.operators.columns import compute_once
from panelcast.operators.edit_distance import edit_distance_join
from panelcast.sources.scratch import materialize

MAX_EDITS = 2


def spelling_keys(name_dfs: Sequence[DataFrame]) -> DataFrame:
    """Count each distinct name across single-column DataFrames and add its city and search keys."""
    names = (
        reduce(DataFrame.union, name_dfs).toDF("raw_name").where("raw_name IS NOT NULL")
    )
    return (
        names.groupBy("raw_name")
        .agg(F.count("*").alias("row_count"))
        .select(
            "raw_name",
            city_key("raw_name").alias("city_norm"),
            search_key("raw_name").alias("search_key"),
            "row_count",
        )
    )


def distinct_keys(names: DataFrame) -> DataFrame:
    """Return the distinct non-empty `city_norm` keys of a single-column DataFrame.

    Names are deduplicated first, so each spelling is normalized only once.
    """
    normalized = compute_once(names.toDF("name").distinct(), city_norm=city_key("name"))
    return normalized.where("city_norm <> ''").select("city_norm").distinct()


def source_coverage(
    annual_prices: DataFrame, education_index: DataFrame, coords: DataFrame
) -> DataFrame:
    """Count each city's years with prices, school results and both, and flag geocoded cities."""
    mentions = (
        annual_prices.selectExpr("city_norm", "year", "'prices' AS source")
        .union(education_index.selectExpr("city_norm", "year", "'schools'"))
        .union(coords.selectExpr("city_key", "int(NULL)", "'coords'"))
        .where("city_norm <> ''")
    )
    price_years, school_years = (
        F.collect_list(F.when(F.col("source") == source, F.col("year")))
        for source in ("prices", "schools")
    )
    return mentions.groupBy("city_norm").agg(
        F.size(price_years).cast("long").alias("price_years"),
        F.size(school_years).cast("long").alias("school_years"),
        F.size(F.array_intersect(price_years, school_years))
        .cast("long")
        .alias("shared_years"),
        F.bool_or(F.col("source") == "coords").alias("has_coords"),
    )


def closest_keys(
    keys: DataFrame, known_keys: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Find the closest known key within `max_edits` for each `city_norm` with no exact match.

    `candidates` counts the known keys at that `distance`; `match_norm` is the first in sort order.
    """
    unmatched = materialize(keys.join(known_keys, "city_norm", "left_anti"))
    best_match = F.min(F.struct("distance", "target"))
    counts = F.array(
        *[F.count_if(F.col("distance") == edits) for edits in range(max_edits + 1)]
    )
    closest = (
        edit_distance_join(unmatched, known_keys, max_edits)
        .groupBy(F.col("probe").alias("city_norm"))
        .agg(
            best_match["target"].alias("match_norm"),
            best_match["distance"].alias("distance"),
            F.get(counts, best_match["distance"]).alias("candidates"),
        )
    )
    return unmatched.join(closest, "city_norm", "left").fillna(0, ["candidates"])
