"""Forecasts from the latest prices, where the outcome isn't known yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.store import GrowthModel
from panelcast.operators.columns import compute_once
from panelcast.prices.snapshots import (
    FEATURES,
    HORIZONS,
    MOMENTUM_YEARS,
    latest_snapshots,
    momentum,
)


def forecast_latest(
    annual: DataFrame,
    model: GrowthModel,
    horizons: Sequence[int] = HORIZONS,
    key: str = "city_norm",
) -> DataFrame:
    """Score the latest snapshot of each key for every horizon and add the projected price."""
    latest = latest_snapshots(annual, [key]).select(
        F.explode(F.lit(list(horizons))).alias("horizon"),
        key,
        "snapshot_year",
        *FEATURES,
    )
    projected = F.expr(
        "if(price_level > 0, price_level * pow(1 + predicted_cagr, horizon), NULL)"
    )
    return model.score(latest).withColumn("projected_price", projected)


def project_prices(
    annual: DataFrame, model: GrowthModel, years: int = 10, horizon: int = 5
) -> DataFrame:
    """Project each city's price year by year, feeding each projected price back in as a feature.

    Each step adds a price column to a single row per city, so the steps need no shuffle.
    """
    price_by_year = F.map_from_entries(F.collect_list(F.struct("year", "price_level")))
    lag_exprs = [f"by_year[last_year - {lag}]" for lag in range(MOMENTUM_YEARS, -1, -1)]
    price_cols = [f"price_{i}" for i in range(len(lag_exprs))]
    projections = (
        annual.groupBy("city_norm")
        .agg(F.max("year").alias("last_year"), price_by_year.alias("by_year"))
        .selectExpr("city_norm", "last_year", f"{horizon}", *lag_exprs)
        .toDF("city_norm", "last_year", "horizon", *price_cols)
        .where(F.col(price_cols[-1]) > 0)
    )
    stack_args = []
    for step in range(1, years + 1):
        rate = f"rate_{step}"
        price = f"price_{len(price_cols)}"
        inputs = projections.withColumn("price_level", F.col(price_cols[-1]))
        inputs = inputs.withColumn(
            "price_momentum_3y", momentum(F.col(price_cols[-1 - MOMENTUM_YEARS]))
        )
        projections = compute_once(
            model.score(inputs),
            **{
                rate: F.col("predicted_cagr"),
                price: F.expr("price_level * (1 + predicted_cagr)"),
            },
        ).drop("predicted_cagr", *FEATURES)
        price_cols.append(price)
        stack_args.append(f"last_year + {step}, {rate}, {price}")
    return projections.selectExpr(
        "city_norm",
        f"stack({years}, {', '.join(stack_args)}) AS (year, growth_rate, projected_price)",
    )
