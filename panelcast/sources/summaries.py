"""Small summary tables built from job metrics."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_summary_table(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a DataFrame from records, filling missing fields with null.

    Uses Arrow so that reading the result does not start a Python worker.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(list(records), arrow_schema))
