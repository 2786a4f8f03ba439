"""Ready-to-render map tables: markers, heatmap points, bounding boxes and grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.display import format_percent
from panelcast.functions.growth import HEAT_BANDS, MARKER_BANDS, Bands
from panelcast.functions.numbers import clamp
from panelcast.places.coordinates import with_coordinates
from panelcast.serving.rankings import RANKING_KEYS
from panelcast.sources.scratch import materialize

MAX_MAP_POINTS = 200
_POINT_COLUMNS = (*RANKING_KEYS, "rank_no", "city_norm", "predicted_cagr", "lat", "lon")

# Marker radius in pixels: minimum, maximum and increase per unit of growth.
_MIN_RADIUS = 6.0
_MAX_RADIUS = 30.0
_RADIUS_PER_GROWTH = 200
# Growth rate that maps to full intensity, unless the ranking contains a higher one.
_MIN_HEAT_SCALE = 0.12


def build_marker_layer(ranking: DataFrame, coords: DataFrame) -> DataFrame:
    """Build a marker for each ranked city with coordinates; the others leave gaps in `rank_no`."""
    growth = F.col("predicted_cagr")
    geocoded = with_coordinates(ranking, coords).withColumn(
        "band", MARKER_BANDS.number(growth)
    )
    return geocoded.select(
        *_POINT_COLUMNS,
        "band",
        MARKER_BANDS.color(F.col("band")).alias("color"),
        clamp(
            _MIN_RADIUS + _RADIUS_PER_GROWTH * growth, _MIN_RADIUS, _MAX_RADIUS
        ).alias("radius"),
        format_percent(growth, 1).alias("growth_text"),
    )


def build_heat_layer(ranking: DataFrame, coords: DataFrame) -> DataFrame:
    """Build heatmap points scaled to each ranking's top forecast, even if it has no coordinates."""
    growth = F.col("predicted_cagr")
    ranking = materialize(ranking)
    scale = F.greatest(F.lit(_MIN_HEAT_SCALE), growth).alias("heat_scale")
    scale_per_ranking = ranking.where("rank_no = 1").select(*RANKING_KEYS, scale)
    scaled = ranking.join(F.broadcast(scale_per_ranking), list(RANKING_KEYS))
    scaled = scaled.withColumn("band", HEAT_BANDS.number(growth))
    return with_coordinates(scaled, coords).select(
        *_POINT_COLUMNS,
        "heat_scale",
        clamp(growth / F.col("heat_scale"), 0.0, 1.0).alias("intensity"),
        "band",
        HEAT_BANDS.color(F.col("band")).alias("color"),
    )


def build_legend(points: DataFrame, bands: Bands = MARKER_BANDS) -> DataFrame:
    """Build a legend for each ranking, with every band's label, color and point count."""
    band = bands.number(F.col("predicted_cagr"))
    counts = F.array(
        *[F.count_if(F.col("band") == band_no) for band_no in range(len(bands.colors))]
    )
    return (
        points.withColumn("band", band)
        .groupBy(*RANKING_KEYS)
        .agg(counts.alias("counts"))
        .select(*RANKING_KEYS, F.posexplode("counts").alias("band", "markers"))
        .select(
            *RANKING_KEYS,
            "band",
            bands.label(F.col("band")).alias("label"),
            bands.color(F.col("band")).alias("color"),
            "markers",
        )
    )


def compute_layer_bounds(points: DataFrame, padding: float = 0.2) -> DataFrame:
    """Compute each ranking's bounding box, extended on each side by `padding` times the span."""
    bounds = []
    for axis, min_name, max_name in (
        ("lat", "south", "north"),
        ("lon", "west", "east"),
    ):
        margin = padding * (F.max(axis) - F.min(axis))
        bounds += [
            (F.min(axis) - margin).alias(min_name),
            (F.max(axis) + margin).alias(max_name),
        ]
    return points.groupBy(*RANKING_KEYS).agg(F.count("*").alias("points"), *bounds)


def build_heat_grid(
    scored: DataFrame, coords: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Aggregate all forecasts into grid cells, for maps with too many cities to render."""
    growth = F.col("predicted_cagr")
    return (
        with_coordinates(scored, coords)
        .groupBy(
            *RANKING_KEYS,
            F.floor(F.col("lat") * cells_per_degree).try_cast("int").alias("cell_row"),
            F.floor(F.col("lon") * cells_per_degree).try_cast("int").alias("cell_col"),
        )
        .agg(
            F.count("*").alias("cities"),
            F.avg(growth).alias("mean_cagr"),
            F.max(growth).alias("max_cagr"),
            F.min(F.struct(-growth, "city_norm"))["city_norm"].alias("best_city"),
        )
    )
