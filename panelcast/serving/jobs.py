"""Entry points that serve forecasts from stored matrices and a saved model.

`model_path` is a directory written by the training stage, or a table of tree leaves.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.names import city_key
from panelcast.models import attribution
from panelcast.models.effects import feature_effects
from panelcast.models.features import (
    model_inputs,
    read_yearly_features,
    with_features_filled,
)
from panelcast.models.split import IS_TRAIN, split_by_year
from panelcast.models.store import GrowthModel, load_leaves, load_model, load_ranges
from panelcast.places.coordinates import read_coordinates
from panelcast.prices.annual import last_prices
from panelcast.prices.matrices import in_asked_years, read_matrix, stacked
from panelcast.prices.snapshots import HORIZONS, LABEL
from panelcast.prices.wide import read_wide
from panelcast.releases.updates import (
    base_years,
    upsert_year_prices,
    region_cities,
    latest_changes,
)
from panelcast.serving import maps, rankings, requests
from panelcast.serving.published import (
    ForecastTable,
    forecast_regions,
    build_region_snapshots,
    with_city_features,
)
from panelcast.sources import files
from panelcast.sources.outputs import write_lines
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import BATCH_REQUESTS, FORECAST_REQUESTS, PRICE_UPDATES

logger = logging.getLogger(__name__)


def read_scored(
    spark: SparkSession,
    matrix_dir: str,
    model_path: str,
    years: Sequence[int] | DataFrame | None = None,
    horizons: Sequence[int] = HORIZONS,
    filled: bool = False,
) -> DataFrame:
    """Read and score the stored snapshots, returning the model's features and `predicted_cagr`.

    Only `years` are read, given as a list or a table of requests. With `filled`, missing features
    are returned as 0, the value the model used. A missing matrix or model raises an error, as does
    a matrix that lacks a model feature. A listed year with no rows logs a warning.
    """
    matrices = _read_matrices(spark, matrix_dir, horizons)
    model = load_model(spark, model_path, horizons)
    return model.score(_build_model_inputs(matrices, model, years, filled))


def predict_city(
    spark: SparkSession,
    matrix_dir: str,
    model_path: str,
    city: str,
    year: int,
    horizon: int = requests.DEFAULT_HORIZON,
) -> DataFrame:
    """Return the forecast and input features for one city and year; empty if there is none."""
    scored = read_scored(spark, matrix_dir, model_path, [year], [horizon], filled=True)
    with_city = scored.withColumn("_city", F.lit(city))
    return with_city.where(F.col("city_norm") == city_key("_city")).drop("_city", LABEL)


def predict_cities(
    spark: SparkSession, requests_path: str, matrix_dir: str, model_path: str
) -> DataFrame:
    """Answer the single-city requests in a stored request log."""
    request_log = FORECAST_REQUESTS.read(spark, requests_path).where(
        "endpoint = 'predict'"
    )
    scored = read_scored(spark, matrix_dir, model_path, request_log, filled=True)
    return requests.answer_predictions(request_log, scored)


def predict_batches(
    spark: SparkSession, requests_path: str, matrix_dir: str, model_path: str
) -> DataFrame:
    """Answer the JSON batch requests in a stored request log."""
    items = requests.explode_batch_requests(BATCH_REQUESTS.read(spark, requests_path))
    return requests.answer_batches(
        items, read_scored(spark, matrix_dir, model_path, items)
    )


def answer_rank_log(
    spark: SparkSession, requests_path: str, matrix_dir: str, model_path: str
) -> DataFrame:
    """Answer the ranking requests in a stored request log."""
    request_log = FORECAST_REQUESTS.read(spark, requests_path).where(
        "endpoint = 'rank'"
    )
    return requests.answer_rankings(
        request_log, read_scored(spark, matrix_dir, model_path, request_log)
    )


def explain(
    spark: SparkSession,
    matrix_dir: str,
    model_path: str,
    years: Sequence[int] | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Decompose the forecasts for `years` into the training mean and per-feature effects.

    Supports models trained on price level and momentum. For other models, see `explain_features`.
    """
    matrices = _read_matrices(spark, matrix_dir, horizons)
    model = load_leaves(spark, model_path, horizons)
    background = split_by_year(_build_model_inputs(matrices, model)).where(IS_TRAIN)
    return attribution.explain(
        model.score(_build_model_inputs(matrices, model, years)), background, model
    )


def explain_features(
    spark: SparkSession,
    matrix_dir: str,
    model_path: str,
    years: Sequence[int] | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Explain a model with any feature set, returning one row per forecast and feature for `years`.

    Each forecast equals the mean over its horizon's training rows plus its feature effects.
    """
    matrices = _read_matrices(spark, matrix_dir, horizons)
    model = load_ranges(spark, model_path, horizons)
    background = stacked(
        split_by_year(
            _build_model_inputs({horizon: matrix}, model),
            features=model.features(horizon),
        )
        for horizon, matrix in matrices.items()
    )
    return feature_effects(
        _build_model_inputs(matrices, model, years), background.where(IS_TRAIN), model
    )


def rank(
    spark: SparkSession,
    matrix_dir: str,
    model_path: str,
    years: Sequence[int] | None = None,
    horizons: Sequence[int] = HORIZONS,
    length: int = rankings.RANKING_LENGTH,
) -> DataFrame:
    """Return the top `length` forecasts for each year and horizon."""
    scored = read_scored(spark, matrix_dir, model_path, years, horizons)
    return rankings.rank_by_predicted_growth(scored, length)


def map_markers(
    spark: SparkSession,
    matrix_dir: str,
    model_path: str,
    coords_path: str,
    years: Sequence[int] | None = None,
    horizons: Sequence[int] = HORIZONS,
    length: int = maps.MAX_MAP_POINTS,
) -> DataFrame:
    """Build the map markers for each year and horizon."""
    coords = read_coordinates(spark, coords_path)
    return maps.build_marker_layer(
        rank(spark, matrix_dir, model_path, years, horizons, length), coords
    )


def map_heat(
    spark: SparkSession,
    matrix_dir: str,
    model_path: str,
    coords_path: str,
    years: Sequence[int] | None = None,
    horizons: Sequence[int] = HORIZONS,
    length: int = maps.MAX_MAP_POINTS,
) -> DataFrame:
    """Build the heatmap points for each year and horizon."""
    coords = read_coordinates(spark, coords_path)
    return maps.build_heat_layer(
        rank(spark, matrix_dir, model_path, years, horizons, length), coords
    )


def publish_rankings(
    spark: SparkSession,
    matrix_dir: str,
    model_path: str,
    output_path: str,
    years: Sequence[int] | None = None,
    horizons: Sequence[int] = HORIZONS,
    length: int = rankings.RANKING_LENGTH,
) -> DataFrame:
    """Write the rankings for the given years and horizons as JSON lines."""
    files.require_disjoint_paths(spark, output_path, matrix_dir, model_path)
    return write_ranking_json(
        rank(spark, matrix_dir, model_path, years, horizons, length), output_path
    )


def write_ranking_json(ranking: DataFrame, output_path: str) -> DataFrame:
    """Write a ranking as JSON lines, and return it with each row's `record`."""
    records = materialize(rankings.with_json_records(ranking))
    num_written = write_lines(records.select("record"), output_path)
    logger.info("Wrote %d ranking records to %s", num_written, output_path)
    return records


def publish_forecasts(
    spark: SparkSession,
    prices_path: str,
    model_path: str,
    table_path: str,
    updates_path: str | None = None,
    figures_path: str | None = None,
) -> int:
    """Publish ranked forecasts for all regions as a new serving table version; return its number.

    Prices come from a wide table, with any releases at `updates_path` applied. Additional model
    features come from the yearly features at `figures_path`, joined on each region's latest
    name.
    """
    input_paths = filter(None, [prices_path, model_path, updates_path, figures_path])
    files.require_disjoint_paths(spark, table_path, *input_paths)
    model = load_model(spark, model_path)
    wide_df = read_wide(spark, prices_path)
    prices, updates = base_years(wide_df), None
    if updates_path:
        updates = PRICE_UPDATES.read(spark, updates_path)
        prices = upsert_year_prices(prices, latest_changes(updates))
    regions = build_region_snapshots(last_prices(prices))
    if figures_path:
        yearly_features = read_yearly_features(spark, figures_path)
        regions = with_city_features(
            regions, region_cities(wide_df, updates), yearly_features
        )

    table = ForecastTable(spark, table_path)
    version_no = table.publish(table.draft(forecast_regions(regions, model)))
    logger.info("Published version %d of %s", version_no, table_path)
    return version_no


def restore_forecasts(spark: SparkSession, table_path: str, version_no: int) -> int:
    """Restore an earlier version of the serving table and return the new version number."""
    return ForecastTable(spark, table_path).restore(version_no)


def read_forecasts(
    spark: SparkSession, table_path: str, version_no: int | None = None
) -> DataFrame:
    """Read the current or an earlier version of the serving table."""
    return ForecastTable(spark, table_path).read(version_no)


def rank_regions(
    spark: SparkSession,
    table_path: str,
    year: int,
    horizon: int = requests.DEFAULT_HORIZON,
    length: int = rankings.RANKING_LENGTH,
    version_no: int | None = None,
) -> DataFrame:
    """Return one year's top regions from the serving table, scanning only that year's files."""
    ranking = ForecastTable(spark, table_path).ranking(
        year, horizon, length, version_no
    )
    return ranking.orderBy("rank_no")


def look_up_region(
    spark: SparkSession, table_path: str, region_id: int, version_no: int | None = None
) -> DataFrame:
    """Return one region's forecasts from the serving table, using row group pruning."""
    return ForecastTable(spark, table_path).region(region_id, version_no)


def _read_matrices(
    spark: SparkSession, matrix_dir: str, horizons: Sequence[int]
) -> dict[int, DataFrame]:
    if not horizons or not set(horizons) <= set(HORIZONS):
        raise ValueError(
            f"Horizons must be among {list(HORIZONS)}, not {list(horizons)}"
        )
    return {horizon: read_matrix(spark, matrix_dir, horizon) for horizon in horizons}


def _build_model_inputs(
    matrices: dict[int, DataFrame],
    model: GrowthModel,
    years: Sequence[int] | DataFrame | None = None,
    filled: bool = False,
) -> DataFrame:
    """Union the requested years of each matrix, with the features of that horizon's model."""
    inputs = (
        model_inputs(
            _filter_years(matrix, years, horizon), model.features(horizon), horizon
        )
        for horizon, matrix in matrices.items()
    )
    return stacked(map(with_features_filled, inputs) if filled else inputs)


def _filter_years(
    matrix: DataFrame, years: Sequence[int] | DataFrame | None, horizon: int
) -> DataFrame:
    if years is None:
        return matrix
    if isinstance(years, DataFrame):
        return in_asked_years(matrix, years)
    filtered = matrix.where(F.col("snapshot_year").isin(list(years)))
    # `snapshot_year` is a partition column, so this reads at most the file footers.
    available_years = filtered.agg(F.collect_set("snapshot_year")).first()[0]
    for year in sorted(set(years).difference(available_years)):
        logger.warning("The %d-year matrix has no rows for %d", horizon, year)
    return filtered
