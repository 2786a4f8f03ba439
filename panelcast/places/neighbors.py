"""Spatial analysis: momentum of neighboring cities and clusters of high forecast growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.clusters import with_clusters
from panelcast.operators.proximity import site, radius_self_join
from panelcast.operators.skew import salted_join, with_group_stats
from panelcast.places.coordinates import with_coordinates
from panelcast.sources.scratch import materialize


def compute_neighbor_momentum(
    matrix: DataFrame, coords: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Compute neighbor count and mean neighbor momentum per geocoded snapshot of one horizon.

    Coordinates do not change over time, so each city's years are packed into one row and distances
    are computed once. Cities with identical coordinates are pre-aggregated before the spatial join.
    """
    by_year = F.map_from_entries(
        F.collect_list(F.struct("snapshot_year", "price_momentum_3y"))
    )
    geocoded = with_coordinates(
        matrix.groupBy("city_norm").agg(by_year.alias("momentum")), coords
    )
    cities = materialize(geocoded.select("city_norm", "momentum", site().alias("site")))
    years = cities.select(F.explode("momentum")).agg(F.collect_set("key")).first()[0]
    radius_totals = _totals_within_radius(cities, years, radius_km)
    year_index = (
        F.array_position(F.lit(years).cast("array<int>"), F.col("snapshot_year")).cast(
            "int"
        )
        - 1
    )
    # The self-join matches each site to itself, so subtract the city's own contribution.
    neighbor_count = F.expr("bigint(totals[2 * slot]) - int(own IS NOT NULL)")
    return (
        salted_join(cities, radius_totals, ["site"], ["city_norm"])
        .selectExpr("city_norm", "totals", "explode(momentum) AS (snapshot_year, own)")
        .withColumn("slot", year_index)
        .withColumn("neighbors", F.zeroifnull(neighbor_count))
        .selectExpr(
            "city_norm",
            "snapshot_year",
            "own AS price_momentum_3y",
            "neighbors",
            "try_divide(totals[2 * slot + 1] - zeroifnull(own), neighbors) AS neighbor_mean",
        )
    )


def find_hotspots(
    forecasts: DataFrame,
    coords: DataFrame,
    min_growth: float = 0.04,
    link_km: float = 15.0,
) -> DataFrame:
    """Cluster cities with forecast growth of at least `min_growth` into connected components.

    Cities within `link_km` are connected. Each hotspot is labeled with its smallest city key.
    """
    high_growth = with_coordinates(
        forecasts.where(F.col("predicted_cagr") >= min_growth), coords
    )
    cities = materialize(
        high_growth.select("city_norm", "predicted_cagr", site().alias("site"))
    )
    return with_group_stats(
        materialize(with_clusters(cities, link_km, "city_norm").drop("site")),
        ["cluster"],
        ["city_norm"],
        F.min("city_norm").alias("hotspot"),
        F.count("*").alias("hotspot_cities"),
        F.avg("predicted_cagr").alias("hotspot_cagr"),
    ).drop("cluster")


def _totals_within_radius(
    cities: DataFrame, years: Sequence[int], radius_km: float
) -> DataFrame:
    """Aggregate momentum within `radius_km` of each site.

    `totals` is a flat array holding the count and then the sum for each year, in `years` order.
    """
    agg_sql = {
        f"{agg_func}_{i}": f"double(zeroifnull({agg_func}(momentum[{year}])))"
        for i, year in enumerate(years)
        for agg_func in ("count", "sum")
    }
    site_aggs = [F.expr(f"{sql} AS {name}") for name, sql in agg_sql.items()]
    sites = materialize(
        cities.groupBy("site").agg(F.count("*").alias("cities"), *site_aggs)
    )
    totals = F.expr("array(" + ", ".join(f"sum({name})" for name in agg_sql) + ")")
    return (
        radius_self_join(sites, radius_km, list(agg_sql))
        .groupBy("site")
        .agg(totals.cast("array<double>").alias("totals"))
    )
