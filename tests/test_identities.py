"""Tests for place entity resolution on synthetic data with a rename, name collisions and typos."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from panelcast.places import queries
from panelcast.places.identities import mention_counties, resolve_places
from panelcast.sources import tables
from tests.builders import city, make_df, make_wide_table
from tests.comparison import collect_sorted


def test_merges_spelling_variants_but_not_distinct_places_with_same_name(spark):
    regions = [
        city("Alderton", {}, region_id=1),
        city("ALDERTON", {}, region_id=1),
        city("Piñon-Vale", {}, region_id=2, metro="South"),
        city("Springfield", {}, region_id=3),
        city("Springfield", {}, region_id=4, metro="South"),
        city(None, {}, region_id=5, metro=None),
    ]
    published_at = datetime(2026, 1, 1, tzinfo=UTC)
    updates = [
        (1, 1, "Newhaven", "TX", "North", "2026-01", 1.0, published_at),
        (2, 1, None, "TX", None, "2026-02", 1.0, published_at),
    ]
    schools = [
        (10, "alderton"),
        (10, "Adlerton"),
        (10, None),
        (11, "New Haven"),
        (12, "Aldertin"),
        (13, "Springfield"),
        (14, "Farawayville"),
        (None, ""),
    ]
    coords = [
        ("ALDERTON", 33.0, -97.0),
        ("PI ON VALE", 27.0, -97.0),
        ("SPRINGFIELD", 27.2, -97.1),
        ("FARAWAYVILLE", 10.0, 10.0),
    ]
    places_df = resolve_places(
        spark.createDataFrame(make_wide_table(regions, range(2020, 2021))),
        make_df(spark, tables.PRICE_UPDATES.schema, updates),
        make_df(spark, "school_id bigint, city string", schools),
        make_df(spark, tables.CITY_COORDS.schema, coords),
    )
    assert collect_sorted(
        places_df, "source", "raw_name", "place_id", "place_name", "matched_by"
    ) == [
        ("city_coords", "ALDERTON", "region:1", "Newhaven", "name"),
        (
            "city_coords",
            "FARAWAYVILLE",
            "name:FARAWAYVILLE",
            "FARAWAYVILLE",
            "unpriced",
        ),
        ("city_coords", "PI ON VALE", "region:2", "Piñon-Vale", "name"),
        ("city_coords", "SPRINGFIELD", "region:4", "Springfield", "location"),
        ("home_values", None, "region:5", None, "region_id"),
        ("home_values", "ALDERTON", "region:1", "Newhaven", "region_id"),
        ("home_values", "Alderton", "region:1", "Newhaven", "region_id"),
        ("home_values", "Piñon-Vale", "region:2", "Piñon-Vale", "region_id"),
        ("home_values", "Springfield", "region:3", "Springfield", "region_id"),
        ("home_values", "Springfield", "region:4", "Springfield", "region_id"),
        ("price_updates", None, "region:1", "Newhaven", "region_id"),
        ("price_updates", "Newhaven", "region:1", "Newhaven", "region_id"),
        ("school_results", None, "region:1", "Newhaven", "school"),
        ("school_results", "", None, None, "unnamed"),
        ("school_results", "Adlerton", "region:1", "Newhaven", "school"),
        ("school_results", "Aldertin", "region:1", "Newhaven", "spelling"),
        (
            "school_results",
            "Farawayville",
            "name:FARAWAYVILLE",
            "FARAWAYVILLE",
            "unpriced",
        ),
        ("school_results", "New Haven", "region:1", "Newhaven", "name"),
        ("school_results", "Springfield", None, None, "ambiguous"),
        ("school_results", "alderton", "region:1", "Newhaven", "name"),
    ]


def test_county_disambiguates_names_only_when_match_is_unique(spark):
    counties = enumerate(["Red Oak County", "Elm County", "Elm County"], start=1)
    regions = [
        city("Springfield", {}, region_id=i, county_name=name) for i, name in counties
    ]
    school_locations = [
        (10, " tx", "REDOAK co."),
        (11, "TX", "Elm"),
        (12, "OK", "Red Oak"),
        (13, "?", ""),
    ]
    places_df = resolve_places(
        spark.createDataFrame(make_wide_table(regions, range(2020, 2021))),
        make_df(spark, tables.PRICE_UPDATES.schema, []),
        make_df(
            spark,
            "school_id bigint, city string",
            [(n, "Springfield") for n in range(10, 15)],
        ),
        make_df(spark, tables.CITY_COORDS.schema, [("SPRINGFIELD", 30.0, -97.0)]),
        mention_counties(
            make_df(spark, tables.SCHOOL_LOCATIONS.schema, school_locations),
            make_df(
                spark,
                tables.COORD_LOCATIONS.schema,
                [("SPRINGFIELD", "T.X.", "Red-Oak")],
            ),
        ),
    )
    without_region_id_df = places_df.where("matched_by <> 'region_id'")
    assert collect_sorted(
        without_region_id_df, "source_id", "place_id", "matched_by"
    ) == [
        (None, "region:1", "county"),
        (10, "region:1", "county"),
        *((school_id, None, "ambiguous") for school_id in range(11, 15)),
    ]


def test_sample_row_counts_reconcile_and_most_rows_are_matched(spark, sample_dir):
    matched_sum = F.sum(F.when(F.col("place_id").isNotNull(), F.col("row_count")))
    by_source = queries.resolve_city_identities(spark, sample_dir).groupBy("source")
    sources = {table.name: table for table in tables.ALL_TABLES}
    counts = collect_sorted(by_source.agg(F.sum("row_count"), matched_sum))
    assert len(counts) == 4
    for source, row_count, matched_count in counts:
        assert row_count == sources[source].load(spark, sample_dir).count()
        assert matched_count > 0.9 * row_count
