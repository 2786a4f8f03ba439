"""Named queries for city names and places, run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.places import coordinates, identities, matching, neighbors
from panelcast.plans.shared import load_result_index, load_saved_model, load_year_ends
from panelcast.prices.snapshots import snapshots
from panelcast.serving.outlook import forecast_latest
from panelcast.sources.tables import (
    CITY_COORDS,
    COORD_LOCATIONS,
    FORECAST_REQUESTS,
    HOME_VALUES,
    PRICE_UPDATES,
    SCHOOL_LOCATIONS,
    SCHOOL_RESULTS,
)


def city_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct city name in prices, school results and requests, with its keys."""
    return matching.spelling_keys(
        [
            HOME_VALUES.load(spark, data_dir).select("region_name"),
            SCHOOL_RESULTS.load(spark, data_dir).select("city"),
            FORECAST_REQUESTS.load(spark, data_dir).select("city"),
        ]
    )


def city_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cities have prices, school results and coordinates."""
    prices = load_year_ends(spark, data_dir)
    education_index = load_result_index(spark, data_dir)
    return matching.source_coverage(
        prices, education_index, CITY_COORDS.load(spark, data_dir)
    )


def fuzzy_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest city name in the price data for each school city with no exact match."""
    return matching.closest_keys(
        matching.distinct_keys(SCHOOL_RESULTS.load(spark, data_dir).select("city")),
        matching.distinct_keys(HOME_VALUES.load(spark, data_dir).select("region_name")),
    )


def resolve_city_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the names in the price, school and coordinate data to canonical places."""
    tables = (HOME_VALUES, PRICE_UPDATES, SCHOOL_RESULTS, CITY_COORDS)
    counties = identities.mention_counties(
        SCHOOL_LOCATIONS.load(spark, data_dir), COORD_LOCATIONS.load(spark, data_dir)
    )
    return identities.resolve_places(
        *[table.load(spark, data_dir) for table in tables], counties
    )


def geocode_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the free-text searches that match a city name."""
    requests = FORECAST_REQUESTS.load(spark, data_dir)
    return coordinates.geocode(requests, CITY_COORDS.load(spark, data_dir))


def neighbor_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean momentum of neighbors within 25 km for each five-year snapshot."""
    matrix = snapshots(load_year_ends(spark, data_dir), horizons=[5])
    return neighbors.compute_neighbor_momentum(
        matrix, CITY_COORDS.load(spark, data_dir)
    )


def growth_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatial clusters of cities whose latest five-year forecast shows high growth."""
    model = load_saved_model(spark, data_dir, [5])
    forecasts = forecast_latest(load_year_ends(spark, data_dir), model, horizons=[5])
    return neighbors.find_hotspots(forecasts, CITY_COORDS.load(spark, data_dir))
