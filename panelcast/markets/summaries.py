"""Annual summaries of price levels, growth and quantiles by metro or state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.growth import compound_growth
from panelcast.functions.names import has_text
from panelcast.functions.numbers import is_finite
from panelcast.operators.ordering import OrderedGroups, has_large_group
from panelcast.operators.skew import repartition_scan
from panelcast.prices.annual import summarize_rows
from panelcast.prices.wide import WideLayout, pack_price_series, split_years, year_at
from panelcast.sources.scratch import materialize

_METRO_YEAR = ["metro", "year"]


def summarize_metro_years(annual_df: DataFrame) -> DataFrame:
    """Compute mean price, median price and median year-over-year growth per metro and year.

    The medians are exact. They are selected by rank because `median` would buffer all values of
    the largest metro in a single task's memory.
    """
    prev_year_window = (
        Window.partitionBy("city_norm").orderBy("year").rangeBetween(-1, -1)
    )
    growth = compound_growth(
        F.max("price_level").over(prev_year_window), F.col("price_level"), 1
    )
    city_years = materialize(
        annual_df.select(
            *_METRO_YEAR, "city_norm", "price_level", growth.alias("growth")
        )
    )
    long_df = city_years.unpivot(
        [*_METRO_YEAR, "city_norm"], ["price_level", "growth"], "measure", "value"
    ).where("value IS NOT NULL")
    is_large = has_large_group(city_years, _METRO_YEAR)
    ranked_df = (
        OrderedGroups.of(
            long_df, [*_METRO_YEAR, "measure"], ["value", "city_norm"], is_large
        )
        .number("place")
        .totals(size=F.lit(1))
        .result()
    )
    is_price = F.col("measure") == "price_level"
    value = F.col("value")
    is_median_row = F.expr("2 * place BETWEEN size AND size + 2")
    return ranked_df.groupBy(*_METRO_YEAR).agg(
        F.count_if(is_price).alias("cities"),
        F.avg(F.when(is_price, value)).alias("mean_price"),
        F.avg(F.when(is_price & is_median_row, value)).alias("median_price"),
        F.avg(F.when(~is_price & is_median_row, value)).alias("median_growth"),
    )


def count_reporting_cities(wide_df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct city names with a price per metro and year.

    A HyperLogLog sketch with 2 ** 14 registers has about 1% error and stays tiny for small metros.
    """
    valid_df = wide_df.where(
        F.col("region_name").isNotNull() & has_text(F.col("metro"))
    )
    # Hash the name first because HLL sketches ignore empty strings.
    priced_df = (
        summarize_rows(valid_df)
        .select(
            "metro",
            F.xxhash64("region_name").alias("name"),
            F.posexplode_outer("year_ends"),
        )
        .where("col IS NOT NULL")
    )
    return priced_df.groupBy(
        "metro", year_at(WideLayout.of(wide_df).years, "pos").alias("year")
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", sketch_bits)).alias(
            "approx_cities"
        )
    )


def state_price_quantiles(wide_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the count, p10, p50 and p90 of positive monthly prices per state and year.

    Each quantile is an observed price with a rank error of at most count / `accuracy`.
    """
    packed_df = pack_price_series(
        repartition_scan(wide_df, "row_no").where("state_code IS NOT NULL")
    )
    price = F.col("price")
    prices_df = (
        split_years(packed_df, WideLayout.of(wide_df).years)
        .select("state_code", "year", F.explode_outer("prices").alias("price"))
        .where(is_finite(price) & (price > 0))
    )
    quantiles = F.percentile_approx(price, [0.1, 0.5, 0.9], accuracy)
    return prices_df.groupBy("state_code", "year").agg(
        F.count("*").alias("price_count"),
        *[quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))],
    )
