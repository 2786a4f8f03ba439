"""Named queries that span all pipeline stages, run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.audit import count_stages
from panelcast.plans.ranking_run import run_ranking
from panelcast.plans.shared import load_file_index
from panelcast.sources.scratch import create_temp_dir
from panelcast.sources.tables import HOME_VALUES


def prices_to_ranking_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models from raw prices in a temporary directory and rank all cities for 2015."""
    return run_ranking(spark, HOME_VALUES.path(data_dir), create_temp_dir(spark, "run"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cities at each pipeline stage."""
    return count_stages(
        HOME_VALUES.load(spark, data_dir), load_file_index(spark, data_dir)
    )
