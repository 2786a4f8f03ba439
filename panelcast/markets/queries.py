"""Named market queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.markets import price_index, segments, summaries
from panelcast.plans.shared import load_year_ends
from panelcast.prices.annual import city_year_ends
from panelcast.prices.wide import WideLayout
from panelcast.sources.tables import HOME_VALUES


def metro_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price levels and year-over-year growth per metro and year."""
    return summaries.summarize_metro_years(load_year_ends(spark, data_dir, "metro"))


def constant_mix_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an annual price index per metro, controlling for changes in city coverage."""
    wide_df = HOME_VALUES.load(spark, data_dir)
    annual_df = city_year_ends(wide_df, carry=["metro"])
    return price_index.constant_mix_index(annual_df, WideLayout.of(wide_df).years)


def approx_metro_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cities reporting prices per metro and year."""
    return summaries.count_reporting_cities(HOME_VALUES.load(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of monthly home values per state and year."""
    return summaries.state_price_quantiles(HOME_VALUES.load(spark, data_dir))


def city_growth_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five segments by their growth over the last twelve years."""
    return segments.segment_paths(
        segments.growth_paths(load_year_ends(spark, data_dir))
    )
