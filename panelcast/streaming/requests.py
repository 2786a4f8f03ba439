"""Streaming job that responds to forecast requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.serving.jobs import read_scored
from panelcast.serving.requests import answer_predictions, prepare_predict_requests
from panelcast.sources.files import join_path
from panelcast.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable
from panelcast.sources.scratch import materialize, create_temp_dir
from panelcast.sources.tables import FORECAST_REQUESTS
from panelcast.streaming.runner import (
    AVAILABLE_NOW,
    StreamSettings,
    make_upsert_handler,
    start,
    await_all_streams,
)


def get_response_table(spark: SparkSession, store_path: str) -> KeyedTable:
    """Return the table that `answer_stream` appends to."""
    return KeyedTable(
        spark,
        join_path(store_path, "answers"),
        "request_id bigint, received_at timestamp, city_norm string, snapshot_year int,"
        " horizon int, status string, predicted_cagr double",
        keys=(),
    )


def answer_stream(
    spark: SparkSession,
    feed_path: str,
    matrix_dir: str,
    model_path: str,
    store_path: str,
    pace: StreamSettings = AVAILABLE_NOW,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Respond to each 'predict' request exactly once, even if it is late or duplicated.

    The matrices are scored once at startup and bucketed by city. Each batch reads only the buckets
    for its requested cities.
    """
    feed_df = FORECAST_REQUESTS.stream(spark, feed_path, pace.files_per_batch)
    scores = KeyedTable(
        spark,
        create_temp_dir(spark, "scored"),
        "city_norm string, snapshot_year int, horizon int, price_level double,"
        " price_momentum_3y double, predicted_cagr double",
        ["city_norm", "snapshot_year", "horizon"],
        bucket_by=["city_norm"],
        buckets=buckets,
    )
    scores.apply("scored", read_scored(spark, matrix_dir, model_path))
    responses = get_response_table(spark, store_path)

    def apply_batch(batch_name: str, requests_df: DataFrame) -> None:
        # The batch is read several times, but the state store must be updated only once.
        requests_df = materialize(requests_df)
        forecasts_df = scores.matching(
            prepare_predict_requests(requests_df).select(*scores.keys)
        )
        make_upsert_handler(responses)(
            batch_name, answer_predictions(requests_df, forecasts_df)
        )

    deduplicated_df = feed_df.where("endpoint = 'predict'").dropDuplicates(
        ["request_id"]
    )
    await_all_streams(start(deduplicated_df, apply_batch, store_path, "answers", pace))
    return responses.read()
