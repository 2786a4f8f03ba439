"""Named school queries over a directory of tables. Any writes go to temporary directories."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.shared import load_file_index, load_matrices, load_result_index
from panelcast.schools.corrections import SchoolStore
from panelcast.sources.replay import split_into_batches
from panelcast.sources.scratch import create_temp_dir, create_temp_path
from panelcast.sources.tables import HOME_VALUES, SCHOOL_LINES, SCHOOL_RESULTS


def weighted_school_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the education index per city and year from the loaded school results."""
    return load_result_index(spark, data_dir)


def upsert_school_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches, replacing corrected results, and return the stored index."""
    store = SchoolStore(spark, create_temp_dir(spark, "schools"))
    for batch_id, results in split_into_batches(
        SCHOOL_RESULTS.load(spark, data_dir), "loaded_at"
    ).items():
        store.apply(batch_id, results)
    return store.index.read()
