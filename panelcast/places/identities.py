"""Entity resolution for places across the price, school and coordinate data.

The price publisher's region id is the canonical identifier: all historical names of a region map
to it, and regions that share a name stay distinct. The other sources have only names, which are
matched ignoring spaces and punctuation. `matched_by` records how each mention was resolved:

- 'region_id': it comes from a price row, which carries the region id.
- 'name': its name matches a current or former name of exactly one region.
- 'county': several regions share the name, but only one is in the mention's state and county.
- 'location': several regions share the name, and this one's metro is nearest to the coordinates.
- 'school': its name is blank or misspelled, so the school's most frequent city name is used.
- 'spelling': its name is unknown, and exactly one known name is at edit distance 1.
- 'unpriced': no region matches its name, so the name is treated as a separate place.
- 'ambiguous' and 'unnamed': there is not enough information, so it is left unresolved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import city_key, has_text
from panelcast.functions.numbers import has_multiple_values
from panelcast.operators.proximity import site
from panelcast.operators.skew import salted_join, with_group_stats
from panelcast.places.matching import MAX_EDITS, closest_keys
from panelcast.sources.scratch import materialize

_COLUMNS = (
    "source",
    "source_id",
    "raw_name",
    "row_count",
    "place_id",
    "place_name",
    "matched_by",
)
_MIN_FUZZY_MATCH_LENGTH = 6


def resolve_places(
    wide_df: DataFrame,
    updates: DataFrame,
    school_results: DataFrame,
    coords: DataFrame,
    counties: DataFrame | None = None,
) -> DataFrame:
    """Return the resolved place for each source, `source_id` (region or school) and `raw_name`.

    `place_id` is 'region:<id>' or 'name:<key>', and a region's `place_name` is its latest name.
    `counties` is the output of `mention_counties`, if the location tables are available.
    """
    regions = materialize(_region_mentions(wide_df, updates))
    name_lookup = materialize(
        regions.where("key <> ''")
        .groupBy("key")
        .agg(
            (F.min("source_id") < F.max("source_id")).alias("is_shared"),
            F.min("place").alias("region"),
        )
    )
    points = coords.select(
        F.col("city_key").alias("raw_name"),
        _compact_city_key("city_key").alias("key"),
        site().alias("site"),
    )
    known_keys = (
        name_lookup.select("key")
        .union(points.select("key"))
        .where("key <> ''")
        .distinct()
    )
    mentions = (
        regions.withColumn("matched_by", F.lit("region_id"))
        .unionByName(
            _coordinate_mentions(points, name_lookup, regions), allowMissingColumns=True
        )
        .unionByName(
            _school_mentions(school_results, name_lookup, materialize(known_keys)),
            allowMissingColumns=True,
        )
    )
    if counties is not None:
        mentions = _disambiguate_by_county(
            materialize(mentions), counties, wide_df, regions
        )
    return mentions.select("*", "place.*").select(*_COLUMNS)


def mention_counties(
    school_locations: DataFrame, coord_locations: DataFrame
) -> DataFrame:
    """Build a `county` lookup for school ids and coordinate keys from the location tables."""
    school_id = F.col("school_id").cast("string")
    schools = school_locations.select(F.lit("school_results"), school_id, _county_key())
    points = coord_locations.select(F.lit("city_coords"), "city_key", _county_key())
    return schools.union(points).toDF("source", "listed_as", "county")


def _county_key() -> Column:
    """Build a normalized state and county key with no 'County' suffix; null if either is blank."""
    county = F.replace(
        F.regexp_replace(city_key("county_name"), " (COUNTY|CO)$", ""), F.lit(" ")
    )
    state = _compact_city_key("state_code")
    return F.when(
        (state != "") & (county != ""), F.concat_ws(" ", state, county)
    ).alias("county")


def _disambiguate_by_county(
    mentions: DataFrame, counties: DataFrame, wide_df: DataFrame, regions: DataFrame
) -> DataFrame:
    region_counties = wide_df.select(
        F.col("region_id").alias("source_id"), _county_key()
    ).distinct()
    county_matches = (
        regions.join(region_counties, "source_id")
        .groupBy("key", "county")
        .agg(
            F.when(~has_multiple_values(F.col("source_id")), F.min("place")).alias(
                "in_county"
            )
        )
    )
    is_ambiguous = F.col("matched_by").isin("ambiguous", "location")
    lookup_key = F.coalesce(F.col("source_id").cast("string"), "raw_name")
    ambiguous = mentions.where(is_ambiguous).withColumn("listed_as", lookup_key)
    for lookup, keys in (
        (counties, ["source", "listed_as"]),
        (county_matches, ["key", "county"]),
    ):
        ambiguous = materialize(
            salted_join(ambiguous, lookup, keys, ["source_id", "raw_name"])
        )
    matched_by = F.when(F.col("in_county").isNull(), F.col("matched_by")).otherwise(
        "county"
    )
    place = F.coalesce("in_county", "place")
    resolved = ambiguous.withColumns({"place": place, "matched_by": matched_by})
    return mentions.where(~is_ambiguous).union(resolved.select(*mentions.columns))


def _compact_city_key(column: str) -> Column:
    return F.replace(city_key(column), F.lit(" "), F.lit(""))


def _place(place_id: Column, place_name: Column) -> Column:
    return F.struct(place_id.alias("place_id"), place_name.alias("place_name"))


def _name_match_columns() -> dict[str, Column]:
    """Build `place` and `matched_by` for mentions joined to the region name lookup on `key`."""
    matched_by = (
        F.when(F.col("key") == "", "unnamed")
        .when(F.col("region").isNull(), "unpriced")
        .when(F.col("is_shared"), "ambiguous")
        .otherwise("name")
    )
    fallback = _place(F.concat(F.lit("name:"), "key"), F.col("key"))
    place = F.when(matched_by == "name", F.col("region")).when(
        matched_by == "unpriced", fallback
    )
    return {"place": place, "matched_by": matched_by}


def _region_mentions(wide_df: DataFrame, updates: DataFrame) -> DataFrame:
    common_cols = ("region_id AS source_id", "region_name AS raw_name", "metro")
    base_mentions = wide_df.selectExpr(
        "'home_values' AS source",
        *common_cols,
        "struct(timestamp(NULL) AS at, row_no AS id) AS seen",
    )
    update_mentions = updates.selectExpr(
        "'price_updates' AS source",
        *common_cols,
        "struct(published_at AS at, update_id AS id) AS seen",
    )
    mentions = (
        base_mentions.union(update_mentions)
        .groupBy("source", "source_id", "raw_name")
        .agg(
            F.count("*").alias("row_count"),
            F.max("seen").alias("seen"),
            F.max_by("metro", F.when(has_text(F.col("metro")), F.col("seen"))).alias(
                "metro"
            ),
        )
        .withColumn("key", _compact_city_key("raw_name"))
    )
    latest_name = F.max_by("raw_name", F.when(F.col("key") != "", F.col("seen")))
    place = _place(F.expr("'region:' || source_id"), latest_name).alias("place")
    return with_group_stats(materialize(mentions), ["source_id"], ["raw_name"], place)


def _coordinate_mentions(
    points: DataFrame, name_lookup: DataFrame, regions: DataFrame
) -> DataFrame:
    matches = materialize(
        salted_join(points, name_lookup, ["key"], ["raw_name"]).withColumns(
            _name_match_columns()
        )
    )
    city_centroid = [F.avg(f"site.{axis}").alias(axis) for axis in "xyz"]
    positions = matches.groupBy("key", "is_shared").agg(
        F.struct(*city_centroid).alias("site")
    )
    metro_regions = regions.where("metro IS NOT NULL AND key <> ''")
    geocoded = salted_join(metro_regions, positions, ["key"], ["source_id"], "inner")

    # Compute each metro's centroid using only cities with unambiguous names.
    metro_centroid = [
        F.avg(F.when(~F.col("is_shared"), F.col(f"site.{axis}"))).alias(axis)
        for axis in "xyz"
    ]
    squared_distance = F.expr(
        " + ".join(f"pow(site.{axis} - {axis}, 2)" for axis in "xyz")
    )
    nearest = (
        with_group_stats(
            materialize(geocoded), ["metro"], ["source_id"], *metro_centroid
        )
        .where("is_shared AND x IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min(F.struct(squared_distance, "place"))["place"].alias("nearest"),
            F.max(F.struct(-squared_distance, "place"))["place"].alias("equally_near"),
        )
        .where("nearest = equally_near")
    )
    has_location_match = F.col("nearest").isNotNull()
    return salted_join(matches, nearest, ["key"], ["raw_name"]).select(
        F.lit("city_coords").alias("source"),
        "raw_name",
        F.lit(1).alias("row_count"),
        "key",
        F.coalesce("nearest", "place").alias("place"),
        F.when(has_location_match, "location")
        .otherwise(F.col("matched_by"))
        .alias("matched_by"),
    )


def _school_mentions(
    results: DataFrame, name_lookup: DataFrame, known_keys: DataFrame
) -> DataFrame:
    mention_cols = ["source_id", "raw_name"]
    mentions = materialize(
        results.groupBy(
            F.col("school_id").alias("source_id"), F.col("city").alias("raw_name")
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("city_norm", _compact_city_key("raw_name"))
    )
    keys = mentions.select("city_norm").distinct()
    fuzzy_matches = materialize(
        closest_keys(keys, known_keys.toDF("city_norm"), max_edits=1)
    )
    primary_city = F.expr(
        "max_by(city_norm, if(city_norm <> '' AND source_id IS NOT NULL,"
        " struct(candidates IS NULL, row_count, city_norm), NULL)) AS usual"
    )
    enriched = with_group_stats(
        materialize(salted_join(mentions, fuzzy_matches, ["city_norm"], mention_cols)),
        ["source_id"],
        ["raw_name"],
        primary_city,
    )
    is_school_match = F.expr(
        "candidates IS NOT NULL AND usual <> city_norm"
        f" AND (city_norm = '' OR levenshtein(city_norm, usual, {MAX_EDITS}) >= 0)"
    )
    is_fuzzy_match = F.expr(
        f"candidates = 1 AND length(city_norm) >= {_MIN_FUZZY_MATCH_LENGTH}"
    )
    key = F.when(is_school_match, F.col("usual")).when(
        is_fuzzy_match, F.col("match_norm")
    )
    corrected = materialize(
        enriched.select(
            *mention_cols,
            "row_count",
            key.otherwise(F.col("city_norm")).alias("key"),
            F.when(is_school_match, "school")
            .when(is_fuzzy_match, "spelling")
            .alias("correction"),
        )
    )
    resolved = salted_join(corrected, name_lookup, ["key"], mention_cols).withColumns(
        _name_match_columns()
    )
    correction = F.when(F.col("place").isNotNull(), F.col("correction"))
    return resolved.select(
        F.lit("school_results").alias("source"),
        *mention_cols,
        "row_count",
        "key",
        "place",
        F.coalesce(correction, "matched_by").alias("matched_by"),
    )
