"""Upsert corrections into stored school results and incrementally maintain their index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.names import city_key
from panelcast.operators.ordering import latest_per_key
from panelcast.schools.scores import (
    INDEX_KEYS,
    INDEX_SCHEMA,
    clean_results,
    weighted_index,
)
from panelcast.sources import files
from panelcast.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import SCHOOL_RESULTS

# A result with a null `school_id` can't be corrected, so its own id is used to make its key unique.
_RESULT_KEYS = ("school_id", "school_year", "unassigned_id")
_VERSION_COLUMNS = ("loaded_at", "result_id")
_CITY_YEAR_KEYS = ("city_norm", "school_year")


def get_index_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the education index table, keyed by city and year."""
    return KeyedTable(spark, path, INDEX_SCHEMA, INDEX_KEYS, live="result_count > 0")


class SchoolStore:
    """Stores the current result per school and year in `results`, and their index in `index`.

    Results are stored twice: bucketed by school, and by city and year. A batch reads only the
    buckets for its schools and for the city-years they move into or out of. School years absent
    from the batch are filtered out in the scan.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        schema = f"{SCHOOL_RESULTS.schema}, unassigned_id bigint, city_norm string"
        self.results = KeyedTable(
            spark,
            files.join_path(path, "results"),
            schema,
            _RESULT_KEYS,
            _VERSION_COLUMNS,
            bucket_by=_RESULT_KEYS,
            buckets=buckets,
        )
        self.by_city = KeyedTable(
            spark,
            files.join_path(path, "results_by_city"),
            f"{schema}, is_current boolean",
            ("city_norm", *_RESULT_KEYS),
            live="is_current",
            bucket_by=_CITY_YEAR_KEYS,
            buckets=buckets,
        )
        self.index = get_index_table(spark, files.join_path(path, "index"))

    def apply(self, batch_id: str, results: DataFrame) -> None:
        """Upsert a batch and recompute the index for the affected city-years.

        Batches may arrive in any order. After an interruption, retry the same batch.
        """
        if self.results.has(batch_id):
            return
        years = results.agg(F.collect_set("school_year")).first()[0]
        year_filter = F.col("school_year").isin(years) | F.col("school_year").isNull()
        unassigned_id = F.when(F.col("school_id").isNull(), F.col("result_id"))
        incoming = results.withColumn("unassigned_id", unassigned_id)
        existing = self.results.matching(incoming.select(*_RESULT_KEYS)).where(
            year_filter
        )
        changes = materialize(_compute_result_changes(incoming, existing))

        affected_keys = changes.select(*_CITY_YEAR_KEYS).where(
            "school_year IS NOT NULL"
        )
        # Look up before writing to avoid reading back this batch's own rows.
        city_results = self.by_city.matching(affected_keys).where(year_filter)
        self.by_city.apply(batch_id, changes)
        self.index.apply(batch_id, _compute_index_updates(changes, city_results))
        # Write last, so a retry after an interruption still sees each school's previous city.
        self.results.apply(batch_id, changes.where("is_current"))


def _compute_result_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming results that become current, plus a tombstone for a moved school's old city.

    `was_current` marks the city of the school's previous result.
    """
    key = _null_safe_result_key().alias("key")
    version = F.struct(*_VERSION_COLUMNS)
    keyed = incoming.select("*", key).drop(*_RESULT_KEYS)
    # Materialize first, so no task sorts for both the lookup and the incoming batch at once.
    existing_versions = materialize(
        existing.select(
            key, version.alias("old_version"), F.col("city_norm").alias("old_city")
        )
    )
    upserts = (
        latest_per_key(keyed, ["key"], _VERSION_COLUMNS)
        .join(existing_versions, "key", "left")
        .where(F.col("old_version").isNull() | (version >= F.col("old_version")))
        .withColumn("new_city", city_key("city"))
    )
    cities = F.array_distinct(F.array("new_city", F.coalesce("old_city", "new_city")))
    return upserts.withColumn("city_norm", F.explode_outer(cities)).selectExpr(
        "key.*",
        *keyed.drop("key").columns,
        "city_norm",
        "city_norm = new_city AS is_current",
        "city_norm <=> old_city AS was_current",
    )


def _compute_index_updates(changes: DataFrame, city_results: DataFrame) -> DataFrame:
    """Recompute index rows for the city-years in `changes`, given their stored `city_results`."""
    changed_keys = changes.select(_null_safe_result_key().alias("key"))
    unchanged = city_results.join(
        changed_keys, _null_safe_result_key() == F.col("key"), "left_anti"
    )
    upserts = changes.where("is_current").select(*unchanged.columns)
    new_index = weighted_index(
        clean_results(unchanged).unionByName(clean_results(upserts))
    )
    # Only a city-year that lost a result can become empty. Its row of nulls acts as a tombstone.
    delete_candidates = (
        changes.where("was_current AND school_year IS NOT NULL")
        .select(*_CITY_YEAR_KEYS)
        .distinct()
    )
    return new_index.join(delete_candidates.toDF(*INDEX_KEYS), list(INDEX_KEYS), "full")


def _null_safe_result_key() -> Column:
    """Return the key as a single null-safe struct, so a window and a join can share a shuffle."""
    return F.struct(*_RESULT_KEYS)
