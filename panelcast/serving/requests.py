"""Bulk responses to request logs. Invalid requests get an error status and never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import city_key, quoted
from panelcast.models.features import feature_columns
from panelcast.operators.columns import compute_once
from panelcast.operators.skew import salted_join
from panelcast.prices.snapshots import HORIZONS
from panelcast.serving.rankings import (
    RANKING_KEYS,
    RANKING_LENGTH,
    rank_by_predicted_growth,
)
from panelcast.session import temporary_settings
from panelcast.sources.scratch import materialize

DEFAULT_HORIZON = 5
_SNAPSHOT_KEYS = ["city_norm", "snapshot_year", "horizon"]
_RANKS_PER_PAGE = 100


def prepare_predict_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate 'predict' requests, adding `city_norm` and any validation error as `fault`."""
    error = _first_validation_error(
        F.col("city").isNull() | F.col("snapshot_year").isNull()
    )
    return _deduplicate_requests(requests, "predict").withColumns(
        {"city_norm": city_key("city"), "fault": error}
    )


def answer_predictions(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """Join each distinct 'predict' request to its forecast and all features in `scored`."""
    prepared = prepare_predict_requests(requests)
    error = F.col("fault")
    response = F.struct("predicted_cagr", *map(quoted, feature_columns(scored))).alias(
        "answer"
    )
    joined = salted_join(
        prepared,
        scored.select(*_SNAPSHOT_KEYS, response),
        _SNAPSHOT_KEYS,
        ["request_id"],
    )
    return joined.withColumn("answer", F.when(error.isNull(), F.col("answer"))).select(
        "request_id",
        "received_at",
        *_SNAPSHOT_KEYS,
        F.coalesce(error, _lookup_status("answer")).alias("status"),
        "answer.*",
    )


def answer_rankings(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """Return the ranking for each distinct 'rank' request, or a single error row with rank 0.

    Cities are ranked once, up to the largest requested `top_n`. Requests are then joined to the
    rankings by page, which spreads both hot years and very long rankings across many tasks.
    """
    prepared = _deduplicate_requests(requests, "rank").fillna(RANKING_LENGTH, ["top_n"])
    error = _first_validation_error(
        F.col("snapshot_year").isNull() | (F.col("top_n") < 0)
    )
    prepared = materialize(
        prepared.select("request_id", *RANKING_KEYS, "top_n", error.alias("fault"))
    )
    max_top_n = prepared.where("fault IS NULL").agg(F.max("top_n")).first()[0]
    forecasts = scored.select(*_SNAPSHOT_KEYS, "predicted_cagr")
    ranked = materialize(rank_by_predicted_growth(forecasts, max(max_top_n or 0, 1)))

    ranking_sizes = ranked.groupBy(*RANKING_KEYS).agg(
        F.max("rank_no").alias("available")
    )
    with_status = prepared.join(
        F.broadcast(ranking_sizes), list(RANKING_KEYS), "left"
    ).withColumn("status", F.coalesce("fault", _lookup_status("available")))
    last_page = F.when(
        F.col("status") == "ok", _rank_to_page("least(top_n, available)")
    )
    requested_pages = with_status.where("status <> 'ok' OR top_n > 0").withColumn(
        "page", F.explode_outer(F.sequence(F.lit(0), last_page))
    )
    ranking_pages = ranked.withColumn("page", _rank_to_page("rank_no"))
    return (
        salted_join(
            requested_pages, ranking_pages, [*RANKING_KEYS, "page"], ["request_id"]
        )
        .where("status <> 'ok' OR rank_no <= top_n")
        .fillna(0, ["rank_no"])
        .select("request_id", "rank_no", "status", "city_norm", "predicted_cagr")
    )


def answer_batches(items: DataFrame, scored: DataFrame) -> DataFrame:
    """Join `explode_batch_requests` output to forecasts: one row per city or per invalid batch."""
    forecasts = scored.select(*_SNAPSHOT_KEYS, "predicted_cagr")
    return salted_join(
        items, forecasts, _SNAPSHOT_KEYS, ["batch_id", "item_no"]
    ).select(
        "batch_id",
        "item_no",
        *_SNAPSHOT_KEYS,
        F.coalesce("fault", _lookup_status("predicted_cagr")).alias("status"),
        "predicted_cagr",
    )


def explode_batch_requests(batches: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per city; an invalid one yields a row with a `fault`.

    A payload looks like {"cities": ["A", "B"], "year": 2015, "h": 5}. It is parsed as a variant,
    which preserves distinctions that a fixed schema would lose: 5 vs. "5", and null vs. absent.
    If a JSON key is duplicated, its last value is used.
    """
    # The parser reads this setting from the session, so materialize before it is restored.
    with temporary_settings(
        batches.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(_parse_batch_items(batches))


def _parse_batch_items(batches: DataFrame) -> DataFrame:
    bodies = compute_once(
        batches.select("batch_id", "payload").distinct(),
        body=_parse_json_object(F.col("payload")),
    )
    year, horizon, cities = (
        F.try_element_at("body", F.lit(field)) for field in ("year", "h", "cities")
    )
    city_array = cities.try_cast("array<variant>")
    well_formed = (
        _is_integer(year)
        & (horizon.isNull() | _is_integer(horizon))
        & (cities.isNull() | city_array.isNotNull())
    )
    parsed = compute_once(
        bodies,
        malformed=~well_formed.eqNullSafe(True),
        snapshot_year=year.try_cast("int"),
        horizon=F.when(horizon.isNull(), DEFAULT_HORIZON).otherwise(
            horizon.try_cast("int")
        ),
    ).withColumn("fault", _first_validation_error(F.col("malformed")))

    def null_if_invalid(value: Column) -> Column:
        return F.when(F.col("fault").isNull(), value)

    items = parsed.select(
        "*", F.posexplode_outer(null_if_invalid(city_array)).alias("place", "item")
    )
    city_name = F.when(
        F.schema_of_variant("item") == "STRING", F.col("item").try_cast("string")
    )
    return (
        items.where("fault IS NOT NULL OR place IS NOT NULL")
        .withColumn("city", city_name)
        .select(
            "batch_id",
            F.zeroifnull(F.col("place") + 1).alias("item_no"),
            null_if_invalid(city_key("city")).alias("city_norm"),
            null_if_invalid(F.col("snapshot_year")).alias("snapshot_year"),
            null_if_invalid(F.col("horizon")).alias("horizon"),
            "fault",
        )
    )


def _parse_json_object(text: Column) -> Column:
    """Parse a string holding exactly one JSON object into a map; return null otherwise.

    The parser stops after the first value. To detect trailing content, the string is wrapped in
    an array, and the element after the object must be the string's own checksum.
    """
    checksum = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    values = F.try_parse_json(wrapped)
    is_single_value = F.try_variant_get(values, "$[1]", "string") == checksum
    return F.when(
        is_single_value, F.try_variant_get(values, "$[0]", "map<string, variant>")
    )


def _is_integer(value: Column) -> Column:
    # Integers beyond 64 bits parse as decimals, but so does 2015.0, which must be rejected.
    return F.schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL\((19|[23][0-9]),0\))\z")


def _deduplicate_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    endpoint_requests = requests.where(F.col("endpoint") == endpoint)
    return endpoint_requests.distinct().fillna(DEFAULT_HORIZON, ["horizon"])


def _first_validation_error(malformed: Column) -> Column:
    is_supported_horizon = F.col("horizon").isin(*HORIZONS).eqNullSafe(True)
    return F.when(malformed, "bad_request").when(~is_supported_horizon, "bad_horizon")


def _lookup_status(result_col: str) -> Column:
    return F.when(F.col(result_col).isNull(), "not_found").otherwise("ok")


def _rank_to_page(rank_expr: str) -> Column:
    return F.expr(f"int(({rank_expr} - 1) div {_RANKS_PER_PAGE})")
