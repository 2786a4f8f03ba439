"""A metro price index that controls for cities entering or leaving the dataset.

Log prices are fitted with city and year fixed effects. Demeaning within each city removes the city
effects exactly and leaves one linear equation per year, whose coefficients are simple sums over
cities. Spark computes those sums, so the solver receives only a years-by-years matrix regardless
of the metro's size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def constant_mix_index(annual_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the price index per metro and year, with base 100 in each metro's first year.

    `years` must include every year in `annual_df`. The index is null (undetermined) for years that
    are not connected to the base year through a chain of shared cities.
    """
    sorted_years = np.array(sorted(years))
    city_years = (
        annual_df.where("price_level > 0")
        .groupBy("city_norm", "metro")
        .agg(
            F.collect_list(
                F.struct("year", F.log("price_level").alias("log_price"))
            ).alias("seen"),
            F.avg(F.log("price_level")).alias("city_mean"),
        )
        .selectExpr("metro", "city_mean", "seen.year AS years", "seen")
        .selectExpr("metro", "city_mean", "years", "inline_outer(seen)")
    )
    overlaps_sql = ", ".join(
        f"sum(if(array_contains(years, {year}), 1 / size(years), 0d))"
        for year in sorted_years
    )
    equations = city_years.groupBy("metro", "year").agg(
        F.count("*").alias("cities"),
        F.sum(F.col("log_price") - F.col("city_mean")).alias("deviation"),
        F.expr(f"array({overlaps_sql})").alias("overlaps"),
    )

    def solve_metro_index(table: pa.Table) -> pa.Table:
        table = table.sort_by("year")
        year_idx = np.searchsorted(sorted_years, table["year"].to_numpy())
        overlap = np.stack(table["overlaps"].to_numpy())[:, year_idx]
        is_connected = np.arange(table.num_rows) == 0
        for _ in range(table.num_rows):
            is_connected = (overlap[is_connected] > 0).any(axis=0)
        free_idx = np.flatnonzero(is_connected)[1:]
        coefficients = (np.diag(table["cities"].to_numpy()) - overlap)[
            np.ix_(free_idx, free_idx)
        ]
        effects = np.zeros(table.num_rows)
        effects[free_idx] = np.linalg.solve(
            coefficients, table["deviation"].to_numpy()[free_idx]
        )
        price_index = pa.array(100 * np.exp(effects), mask=~is_connected)
        return table.select(["metro", "year", "cities"]).append_column(
            "price_index", price_index
        )

    return equations.groupBy("metro").applyInArrow(
        solve_metro_index, "metro string, year int, cities bigint, price_index double"
    )
