"""K-means segmentation of cities by recent price growth."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.growth import compound_growth
from panelcast.prices.snapshots import MOMENTUM_YEARS
from panelcast.sources.scratch import materialize


def growth_paths(annual_df: DataFrame, num_periods: int = 4) -> DataFrame:
    """Compute each city's consecutive three-year growth rates as `growth_1`, `growth_2`, etc.

    The last period ends in the dataset's latest year. Cities missing any period are dropped.
    """
    price_by_year = F.map_from_entries(F.collect_list(F.struct("year", "price_level")))
    city_prices = materialize(
        annual_df.groupBy("city_norm").agg(
            price_by_year.alias("prices"), F.max("year").alias("last_year")
        )
    )
    last_year = F.lit(city_prices.agg(F.max("last_year")).first()[0]).cast("int")
    years = [last_year - MOMENTUM_YEARS * lag for lag in range(num_periods, -1, -1)]
    prices = [F.try_element_at("prices", year) for year in years]
    growth_cols = [
        compound_growth(start, end, MOMENTUM_YEARS).alias(f"growth_{period}")
        for period, (start, end) in enumerate(zip(prices, prices[1:]), start=1)
    ]
    return city_prices.select("city_norm", *growth_cols).dropna()


def segment_paths(paths_df: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Add a k-means `segment` to `growth_paths` output. Features share a unit, so aren't scaled."""
    growth_cols = [name for name in paths_df.columns if name != "city_norm"]
    features_df = materialize(
        VectorAssembler(inputCols=growth_cols, outputCol="_path").transform(paths_df)
    )
    if features_df.isEmpty():
        return paths_df.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        featuresCol="_path", predictionCol="segment", k=k, seed=seed, maxIter=40
    )
    return kmeans.fit(features_df).transform(features_df).drop("_path")
