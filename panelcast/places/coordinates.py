"""Load city centre coordinates and look them up by exact city key."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.names import search_key
from panelcast.operators.skew import salted_join
from panelcast.sources.tables import CITY_COORDS


def read_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Read a coordinate table, rejecting duplicate keys as they would duplicate map markers."""
    coords = CITY_COORDS.read(spark, path)
    duplicate = coords.groupBy("city_key").count().where("count > 1").first()
    if duplicate:
        raise ValueError(
            f"The coordinates at {path} list {duplicate.city_key!r} more than once"
        )
    return coords


def with_coordinates(df: DataFrame, coords: DataFrame) -> DataFrame:
    """Add `lat` and `lon` with an inner join on `city_norm`, dropping unmatched rows.

    There is no broadcast hint because the coordinate table grows with the number of cities.
    """
    return df.join(coords.withColumnRenamed("city_key", "city_norm"), "city_norm")


def geocode(requests: DataFrame, coords: DataFrame) -> DataFrame:
    """Return coordinates for each distinct 'search' request that exactly matches a city key."""
    searches = requests.where("endpoint = 'search'").select("request_id", "city")
    join_key = search_key("city").alias("search_key")
    places = coords.where("city_key <> ''").withColumnRenamed("city_key", "search_key")
    matched = salted_join(
        searches.distinct().select("request_id", join_key),
        places,
        ["search_key"],
        ["request_id"],
        "inner",
        demand=searches.select("request_id", join_key),
    )
    return matched.select("request_id", "search_key", "lat", "lon")
