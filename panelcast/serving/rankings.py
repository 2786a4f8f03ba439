"""Top-N city rankings and their output formats.

Ties are always broken by ascending city key, so rankings are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.display import format_percent, price_text
from panelcast.functions.names import quoted
from panelcast.models.features import feature_columns
from panelcast.operators.ordering import top_per_group
from panelcast.prices.snapshots import FEATURES, LABEL
from panelcast.sources.scratch import materialize

RANKING_LENGTH = 50
RANKING_KEYS = ("horizon", "snapshot_year")


def rank_by_predicted_growth(
    scored: DataFrame, top_n: int = RANKING_LENGTH
) -> DataFrame:
    """Return the top cities by predicted growth per horizon and year. Features are not imputed."""
    ranked = top_per_group(
        scored, RANKING_KEYS, [-F.col("predicted_cagr"), "city_norm"], top_n
    )
    return ranked.select(
        *RANKING_KEYS, "rank_no", "city_norm", "predicted_cagr", *_features(scored)
    )


def rank_by_realized_growth(
    matrices: DataFrame, top_n: int = RANKING_LENGTH
) -> DataFrame:
    """Return the top cities by realized growth per horizon and year."""
    labeled = matrices.where(F.col(LABEL).isNotNull())
    ranked = top_per_group(labeled, RANKING_KEYS, [-F.col(LABEL), "city_norm"], top_n)
    return ranked.select(*RANKING_KEYS, "rank_no", "city_norm", *FEATURES, LABEL)


def rank_within_metros(scored: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top forecasts per horizon, year and metro, with its city count and mean CAGR."""
    keys = [*RANKING_KEYS, "metro"]
    forecasts = materialize(scored.select(*keys, "city_norm", "predicted_cagr"))
    metro_stats = forecasts.groupBy(*keys).agg(
        F.count("*").alias("metro_cities"),
        F.avg("predicted_cagr").alias("metro_mean_cagr"),
    )
    ranked = top_per_group(
        forecasts, keys, [-F.col("predicted_cagr"), "city_norm"], top_n
    )
    return ranked.select(*keys, "rank_no", "city_norm", "predicted_cagr").join(
        metro_stats, keys
    )


def compute_turnover(ranking: DataFrame) -> DataFrame:
    """Label each city 'entered', 'stayed' or 'left' relative to the previous year's ranking.

    High turnover means a ranking is tracking noise and is costly to act on. Years with no
    ranking for the previous year are excluded.
    """
    join_keys = [*RANKING_KEYS, "city_norm"]
    current = materialize(ranking.select(*join_keys, "rank_no"))
    previous = current.withColumn("snapshot_year", F.col("snapshot_year") + 1)
    comparable_rankings = current.select(*RANKING_KEYS).intersect(
        previous.select(*RANKING_KEYS)
    )
    change_type = (
        F.when(F.col("previous_rank_no").isNull(), "entered")
        .when(F.col("rank_no").isNull(), "left")
        .otherwise("stayed")
    )
    return (
        current.join(
            previous.withColumnRenamed("rank_no", "previous_rank_no"), join_keys, "full"
        )
        .join(F.broadcast(comparable_rankings), list(RANKING_KEYS), "left_semi")
        .withColumn("move", change_type)
    )


def format_report(ranking: DataFrame) -> DataFrame:
    """Format a ranking's growth, price and momentum as display strings."""
    return ranking.select(
        *RANKING_KEYS,
        "rank_no",
        "city_norm",
        format_percent(F.col("predicted_cagr"), 2).alias("growth_text"),
        price_text(F.col("price_level")).alias("price_text"),
        format_percent(F.col("price_momentum_3y"), 2).alias("momentum_text"),
    )


def with_json_records(ranking: DataFrame) -> DataFrame:
    """Serialize each ranking row into a JSON `record` column, keeping missing features as null."""
    record = F.struct(
        F.col("city_norm").alias("city"),
        F.col("snapshot_year").alias("year"),
        F.col("horizon").alias("horizon_years"),
        "predicted_cagr",
        F.struct(*_features(ranking)).alias("features"),
    )
    record_json = F.to_json(record, {"ignoreNullFields": "false"}).alias("record")
    output_cols = ["city_norm", "predicted_cagr", *_features(ranking)]
    return ranking.select(*RANKING_KEYS, "rank_no", record_json, *output_cols)


def _features(df: DataFrame) -> list[str]:
    return list(map(quoted, feature_columns(df)))
