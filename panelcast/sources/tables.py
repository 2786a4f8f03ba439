"""Input table schemas, with batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import files
from panelcast.sources.versions import resolve_current_path


@dataclass(frozen=True)
class Table:
    """A Parquet input, stored as a single file or a directory of files."""

    name: str
    schema: str | None

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return files.join_path(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default location under `data_dir`."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from an explicit path."""
        current_path = resolve_current_path(spark, path, f"the {self.name} table")
        return (spark.read.schema(self.schema) if self.schema else spark.read).parquet(
            current_path
        )

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the files at a path as a stream, including those that arrive later."""
        if self.schema is None:
            raise ValueError(
                f"The {self.name} table has no fixed schema to stream with"
            )
        if not files.exists(spark, path):
            raise FileNotFoundError(f"Cannot find the {self.name} feed at {path}")
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_file(spark, path):
            # The file source accepts only directories and globs, so turn the path into a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        # By default, the source skips files more than a week older than the newest one.
        return reader.option("maxFileAge", "36500d").parquet(path)


def is_parquet_input(spark: SparkSession, path: str, description: str) -> bool:
    """Return whether an input is Parquet rather than CSV. Raise if it is missing or empty."""
    sample_file = files.find_data_file(
        spark, resolve_current_path(spark, path, description)
    )
    if sample_file is None:
        raise FileNotFoundError(
            f"Cannot find {description} at {path}: there are no files"
        )
    return sample_file.endswith(".parquet")


_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
_COUNTY_SCHEMA = "state_code string, county_name string"

# The wide table gains a column every month, so its schema is inferred from the files.
HOME_VALUES = Table("home_values", None)
PRICE_LINES = Table("price_lines", _LINES_SCHEMA)
SCHOOL_LINES = Table("school_lines", _LINES_SCHEMA)
PRICE_UPDATES = Table(
    "price_updates",
    "update_id bigint, region_id bigint, region_name string, state_code string, metro string,"
    " month_label string, zhvi double, published_at timestamp",
)
SCHOOL_RESULTS = Table(
    "school_results",
    "result_id bigint, school_id bigint, org_level string, city string, school_year int,"
    " enrollment string, pct_meets string, pct_masters string, loaded_at timestamp",
)
CITY_COORDS = Table("city_coords", "city_key string, lat double, lon double")
SCHOOL_LOCATIONS = Table("school_locations", f"school_id bigint, {_COUNTY_SCHEMA}")
COORD_LOCATIONS = Table("coord_locations", f"city_key string, {_COUNTY_SCHEMA}")
MODEL_LEAVES = Table(
    "model_leaves",
    "leaf_id bigint, horizon int, tree_no int, price_from double, price_to double,"
    " momentum_from double, momentum_to double, leaf_value double",
)
# Written for models with extra features. Each leaf has one range per feature of its horizon.
RANGED_LEAVES = Table(
    "ranged_leaves",
    "leaf_id bigint, horizon int, tree_no int, features array<string>, lows array<double>,"
    " highs array<double>, leaf_value double",
)
FORECAST_REQUESTS = Table(
    "forecast_requests",
    "request_id bigint, endpoint string, city string, snapshot_year int, horizon int, top_n int,"
    " received_at timestamp",
)
BATCH_REQUESTS = Table(
    "batch_requests", "batch_id bigint, payload string, received_at timestamp"
)

ALL_TABLES = (
    HOME_VALUES,
    PRICE_LINES,
    SCHOOL_LINES,
    PRICE_UPDATES,
    SCHOOL_RESULTS,
    CITY_COORDS,
    SCHOOL_LOCATIONS,
    COORD_LOCATIONS,
    MODEL_LEAVES,
    FORECAST_REQUESTS,
    BATCH_REQUESTS,
)
