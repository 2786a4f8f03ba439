"""Row and city counts per pipeline stage, used to find where cities are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import city_key
from panelcast.prices.annual import panel_year_ends
from panelcast.prices.eligibility import (
    DEFAULT_RULES,
    EligibilityRules,
    eligible_cities,
)
from panelcast.prices.panel import to_panel
from panelcast.prices.snapshots import HORIZONS, snapshots
from panelcast.prices.wide import WideLayout


def count_stages(
    wide_df: DataFrame,
    education_index: DataFrame,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Count rows and distinct non-empty city keys per stage, reporting zeros for empty stages.

    As in the pipeline, each stage is built from the previous one, so dropped rows can be traced
    to the stage that dropped them.
    """
    key = city_key(WideLayout.of(wide_df).name)
    eligible = eligible_cities(wide_df, rules)
    panel = to_panel(eligible)
    matrices = snapshots(panel_year_ends(panel))
    stages = [
        "raw",
        "eligible",
        "panel",
        *[f"matrix_{years}y" for years in HORIZONS],
        "education",
    ]
    stage_rows = (
        wide_df.select(key, F.lit("raw"), F.lit(1))
        .union(eligible.select(key, F.lit("eligible"), F.lit(1)))
        .union(panel.selectExpr("city_norm", "'panel'", "1"))
        .union(matrices.selectExpr("city_norm", "concat('matrix_', horizon, 'y')", "1"))
        .union(education_index.selectExpr("city_norm", "'education'", "1"))
        .union(
            wide_df.sparkSession.range(1).select(
                F.lit(""), F.explode(F.lit(stages)), F.lit(0)
            )
        )
        .toDF("city_norm", "stage", "rows")
    )
    return stage_rows.groupBy("stage").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct(F.nullif("city_norm", F.lit(""))).alias("city_count"),
    )
