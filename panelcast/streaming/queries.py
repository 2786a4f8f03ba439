"""Named streaming queries. Each processes all available input and returns the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.shared import stage_matrices
from panelcast.sources.scratch import create_temp_dir
from panelcast.sources.tables import (
    FORECAST_REQUESTS,
    HOME_VALUES,
    MODEL_LEAVES,
    PRICE_UPDATES,
    SCHOOL_RESULTS,
)
from panelcast.streaming import prices, requests, schools


def stream_year_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last price per region and year, using only the release feed."""
    store_path = create_temp_dir(spark, "year-end-stream")
    return prices.track_year_ends(spark, PRICE_UPDATES.path(data_dir), store_path)


def stream_region_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's five-year forecast after applying all new and revised prices."""
    return prices.track_forecasts(
        spark,
        feed_path=PRICE_UPDATES.path(data_dir),
        base_path=HOME_VALUES.path(data_dir),
        model_path=MODEL_LEAVES.path(data_dir),
        store_path=create_temp_dir(spark, "forecast-stream"),
    )


def stream_release_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, withdrawn and non-positive values per metro and publication date."""
    store_path = create_temp_dir(spark, "monitor-stream")
    return prices.monitor_releases(spark, PRICE_UPDATES.path(data_dir), store_path)


def stream_education_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the education index after processing all school results."""
    store_path = create_temp_dir(spark, "education-stream")
    return schools.track_index(spark, SCHOOL_RESULTS.path(data_dir), store_path)


def stream_city_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one stored response for each single-city request."""
    return requests.answer_stream(
        spark,
        feed_path=FORECAST_REQUESTS.path(data_dir),
        matrix_dir=stage_matrices(spark, data_dir),
        model_path=MODEL_LEAVES.path(data_dir),
        store_path=create_temp_dir(spark, "answer-stream"),
    )
