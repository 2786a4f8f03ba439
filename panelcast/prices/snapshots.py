"""Snapshots of point-in-time features and forward price growth labels per region and year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.growth import compound_growth
from panelcast.functions.names import city_key
from panelcast.prices.wide import (
    WideLayout,
    merge_years,
    pack_price_series,
    split_months,
    split_years,
)

HORIZONS = (5, 10)
MOMENTUM_YEARS = 3
FEATURES = ("price_level", "price_momentum_3y")
LABEL = "y_cagr"
MATRIX_COLUMNS = ("horizon", "city_norm", "snapshot_year", *FEATURES, LABEL)


def snapshots(
    annual_df: DataFrame, key: str = "city_norm", horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Build one row per horizon, key and year for which the price `horizon` years later is known.

    `annual_df` must have one `price_level` per key and `year`; other columns are preserved. Adds
    momentum and the label `y_cagr`, along with their inputs `price_before` and `price_after`.
    Range frames match exact years, so an adjacent year is never substituted for a missing one.
    """
    if not horizons or min(horizons) < 1:
        raise ValueError(
            f"Horizons must be positive numbers of years, not {list(horizons)}"
        )
    window = Window.partitionBy(key).orderBy("year")

    def get_price_at(year_offset: int) -> Column:
        return F.max("price_level").over(window.rangeBetween(year_offset, year_offset))

    outcomes = [
        F.struct(
            F.lit(horizon).alias("horizon"), get_price_at(horizon).alias("price_after")
        )
        for horizon in dict.fromkeys(horizons)
    ]
    label = compound_growth(
        F.col("price_level"), F.col("price_after"), F.col("horizon")
    )
    return (
        annual_df.withColumns(
            {
                "price_before": get_price_at(-MOMENTUM_YEARS),
                "_outcomes": F.array(*outcomes),
            }
        )
        .select("*", F.inline_outer("_outcomes"))
        .where("price_after IS NOT NULL")
        .withColumns(
            {"price_momentum_3y": momentum(F.col("price_before")), LABEL: label}
        )
        .withColumnRenamed("year", "snapshot_year")
        .drop("_outcomes")
    )


def momentum(price_before: Column) -> Column:
    """Compute compound annual growth from the price three years earlier to `price_level`."""
    return compound_growth(price_before, F.col("price_level"), MOMENTUM_YEARS)


def latest_snapshots(
    annual_df: DataFrame, keys: Sequence[str] = ("city_norm",)
) -> DataFrame:
    """Return the latest row per key with its momentum, as features for out-of-sample forecasts."""
    window = Window.partitionBy(*keys).orderBy(F.desc("year"))
    price_before = F.max("price_level").over(
        window.rangeBetween(MOMENTUM_YEARS, MOMENTUM_YEARS)
    )
    return (
        annual_df.withColumns(
            {"_place": F.row_number().over(window), "_before": price_before}
        )
        .where("_place = 1")
        .withColumn("price_momentum_3y", momentum(F.col("_before")))
        .withColumnRenamed("year", "snapshot_year")
        .drop("_place", "_before")
    )


def snapshots_by_month(
    eligible_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute momentum and forward growth for each city and month that has a price.

    Growth compares the same calendar month across years. Each year stays in one row as an array of
    twelve prices and is only exploded into months at the end.
    """
    layout = WideLayout.of(eligible_df)
    series = pack_price_series(eligible_df).select(
        "row_no", city_key(layout.name).alias("city_norm"), "prices"
    )
    yearly_df = merge_years(
        split_years(series.where("city_norm <> ''"), layout.years), "city_norm"
    )
    window = Window.partitionBy("city_norm").orderBy("year")

    def get_prices_at(year_offset: int) -> Column:
        return F.first("prices").over(window.rangeBetween(year_offset, year_offset))

    future_prices = {f"after_{horizon}": get_prices_at(horizon) for horizon in horizons}
    shifted = yearly_df.withColumns(
        {"before": get_prices_at(-MOMENTUM_YEARS), **future_prices}
    )
    slot, price = F.col("slot"), F.col("price_level")
    labels = {
        f"{LABEL}_{horizon}y": compound_growth(
            price, F.get(f"after_{horizon}", slot), horizon
        )
        for horizon in horizons
    }
    monthly_df = split_months(shifted).withColumnRenamed("zhvi", "price_level")
    return monthly_df.select(
        "city_norm",
        "month_label",
        "price_level",
        momentum(F.get("before", slot)).alias("price_momentum_3y"),
        *[label.alias(name) for name, label in labels.items()],
    )


def price_histories(annual_df: DataFrame) -> DataFrame:
    """Collect each city's available annual prices into `years` and `prices` arrays, by year."""
    history = F.sort_array(F.collect_list(F.struct("year", "price_level")))
    return (
        annual_df.groupBy("city_norm")
        .agg(history.alias("history"))
        .selectExpr(
            "city_norm", "history.year AS years", "history.price_level AS prices"
        )
    )
