"""Shapley values that attribute a city forecast's deviation from the mean to its two features.

These require the mean forecast over all background rows with one feature fixed at the city's value.
Marginalizing a leaf over a feature scales its value by the fraction of background rows within its
range. Each mean is therefore itself a leaf model, which avoids cross joining cities with
background rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.leaves import (
    LEAF_FEATURES,
    LeafModel,
    cell_spans,
    feature_cuts,
    collect_leaves,
)
from panelcast.operators.side_by_side import map_concurrently


def explain(forecasts: DataFrame, background: DataFrame, model: LeafModel) -> DataFrame:
    """Decompose each `predicted_cagr` into `base_cagr`, `price_effect` and `momentum_effect`.

    The base value is the mean forecast over the horizon's `background` rows. Forecasts for
    horizons with no background rows are dropped.
    """
    spark = forecasts.sparkSession
    marginal_models = map_concurrently(
        spark, lambda name: _marginalize_feature(name, background, model), LEAF_FEATURES
    )
    base_cagr = F.avg("predicted_cagr").alias("base_cagr")
    base_by_horizon = model.score(background).groupBy("horizon").agg(base_cagr)
    df = forecasts.withColumnRenamed("predicted_cagr", "own")
    for feature, marginal_model in marginal_models.items():
        df = marginal_model.score(df).withColumnRenamed(
            "predicted_cagr", f"any_{feature}"
        )
    return df.join(F.broadcast(base_by_horizon), "horizon").selectExpr(
        "horizon",
        "city_norm",
        "snapshot_year",
        "own AS predicted_cagr",
        "base_cagr",
        "(any_momentum - base_cagr + own - any_price) / 2 AS price_effect",
        "(any_price - base_cagr + own - any_momentum) / 2 AS momentum_effect",
    )


def _marginalize_feature(
    feature: str, background: DataFrame, model: LeafModel
) -> LeafModel:
    """Return a model that averages predictions over the background distribution of `feature`."""
    leaves = collect_leaves(model.leaves)
    thresholds = feature_cuts(leaves, feature)
    splits = [-math.inf, *thresholds.tolist(), math.inf]
    values_df = background.select(
        "horizon", (F.col(LEAF_FEATURES[feature]) + 0.0).alias("value")
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol="value", outputCol="cell"
    ).transform(values_df)

    histograms = {
        horizon: np.zeros(len(thresholds) + 1) for horizon in model.horizons()
    }
    # Safe to collect: the histogram size is bounded by the model's split thresholds.
    for horizon, bucket, row_count in (
        bucketed_df.groupBy("horizon", "cell").count().collect()
    ):
        if horizon in histograms:
            histograms[horizon][int(bucket)] = row_count
    leaves["leaf_value"] *= [
        histograms[horizon][span].sum() / max(histograms[horizon].sum(), 1)
        for horizon, span in zip(
            leaves["horizon"], cell_spans(leaves, feature, thresholds)
        )
    ]
    leaves[f"{feature}_from"], leaves[f"{feature}_to"] = -math.inf, math.inf
    table = pa.Table.from_pandas(leaves, preserve_index=False)
    return LeafModel(background.sparkSession.createDataFrame(table))
