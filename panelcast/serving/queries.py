"""Named serving queries over a directory of tables. Any writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.models import attribution
from panelcast.models.leaves import LeafModel
from panelcast.models.split import IS_TRAIN, complete_rows, split_by_year
from panelcast.places.coordinates import with_coordinates
from panelcast.plans.shared import (
    load_matrices,
    load_saved_model,
    load_scored,
    load_year_ends,
    stage_matrices,
)
from panelcast.prices.snapshots import latest_snapshots, snapshots
from panelcast.serving import (
    comparables,
    jobs,
    maps,
    misses,
    outlook,
    rankings,
    requests,
)
from panelcast.sources.scratch import materialize, create_temp_dir
from panelcast.sources.tables import (
    BATCH_REQUESTS,
    CITY_COORDS,
    FORECAST_REQUESTS,
    HOME_VALUES,
    MODEL_LEAVES,
)


def predict_city_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each single-city request, with the features the model used."""
    log_path = FORECAST_REQUESTS.path(data_dir)
    model_path = MODEL_LEAVES.path(data_dir)
    responses = jobs.predict_cities(
        spark, log_path, stage_matrices(spark, data_dir), model_path
    )
    return responses.drop("received_at")


def predict_city_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response per city in each JSON batch request, in order, flagging unmatched ones."""
    log_path = BATCH_REQUESTS.path(data_dir)
    model_path = MODEL_LEAVES.path(data_dir)
    return jobs.predict_batches(
        spark, log_path, stage_matrices(spark, data_dir), model_path
    )


def unanswered_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain unmatched single-city requests per city, suggesting spellings for unknown cities."""
    return misses.explain_misses(
        FORECAST_REQUESTS.load(spark, data_dir), HOME_VALUES.load(spark, data_dir)
    )


def answer_rank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each ranking request, using its year, horizon and `top_n`."""
    request_log = FORECAST_REQUESTS.load(spark, data_dir)
    return requests.answer_rankings(request_log, load_scored(spark, data_dir))


def rank_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cities by predicted growth for each year and horizon."""
    return jobs.rank(
        spark, stage_matrices(spark, data_dir), MODEL_LEAVES.path(data_dir)
    )


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rankings formatted for display."""
    return rankings.format_report(
        rankings.rank_by_predicted_growth(load_scored(spark, data_dir))
    )


def ranking_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rankings as JSON Lines and return the JSON records."""
    ranking = rankings.rank_by_predicted_growth(load_scored(spark, data_dir))
    return jobs.write_ranking_json(ranking, create_temp_dir(spark, "rankings"))


def ranking_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that entered, stayed in or left each ranking since the previous year."""
    return rankings.compute_turnover(
        rankings.rank_by_predicted_growth(load_scored(spark, data_dir))
    )


def realized_growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cities by realized growth for each year and horizon."""
    return rankings.rank_by_realized_growth(load_matrices(spark, data_dir))


def top_cities_per_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metro's top three cities by predicted growth, with the metro's mean forecast."""
    return rankings.rank_within_metros(load_scored(spark, data_dir, "metro"))


def current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city from its latest prices."""
    model = load_saved_model(spark, data_dir)
    return outlook.forecast_latest(load_year_ends(spark, data_dir), model)


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each current forecast to the price level and momentum features."""
    annual = materialize(load_year_ends(spark, data_dir))
    model = LeafModel(MODEL_LEAVES.load(spark, data_dir))
    background = split_by_year(snapshots(annual)).where(IS_TRAIN)
    return attribution.explain(
        outlook.forecast_latest(annual, model), background, model
    )


def historical_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten past cases nearest to each city's latest snapshot, with their 5-year growth."""
    annual = materialize(load_year_ends(spark, data_dir))
    cases = materialize(complete_rows(snapshots(annual, horizons=[5])))
    return comparables.find_nearest_cases(latest_snapshots(annual), cases, horizon=5)


def rolled_price_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each city's price for each of the next ten years."""
    model = load_saved_model(spark, data_dir, [5])
    return outlook.project_prices(load_year_ends(spark, data_dir), model, horizon=5)


def growth_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map markers for the top-ranked cities: position, band, colour, size and label."""
    model_path = MODEL_LEAVES.path(data_dir)
    coords_path = CITY_COORDS.path(data_dir)
    return jobs.map_markers(
        spark, stage_matrices(spark, data_dir), model_path, coords_path
    )


def growth_heat_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmap points for the top-ranked cities, scaled relative to the highest forecast."""
    return maps.build_heat_layer(
        _load_map_ranking(spark, data_dir), CITY_COORDS.load(spark, data_dir)
    )


def map_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the padded bounding box of each map layer."""
    coords = CITY_COORDS.load(spark, data_dir)
    return maps.compute_layer_bounds(
        with_coordinates(_load_map_ranking(spark, data_dir), coords)
    )


def map_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each marker layer's legend, with a label, colour and marker count per band."""
    coords = CITY_COORDS.load(spark, data_dir)
    return maps.build_legend(
        with_coordinates(_load_map_ranking(spark, data_dir), coords)
    )


def growth_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all forecasts into quarter-degree grid cells."""
    return maps.build_heat_grid(
        load_scored(spark, data_dir), CITY_COORDS.load(spark, data_dir)
    )


def _load_map_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.rank_by_predicted_growth(
        load_scored(spark, data_dir), maps.MAX_MAP_POINTS
    )
