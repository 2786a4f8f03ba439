"""Named price queries over a directory of tables. Any output is written to temporary storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import month_label
from panelcast.functions.numbers import is_finite
from panelcast.operators.skew import repartition_scan
from panelcast.plans.shared import load_matrices, load_year_ends, stage_matrices
from panelcast.prices import annual, eligibility, exports, jobs, quality, snapshots
from panelcast.prices.snapshots import FEATURES, LABEL
from panelcast.prices.wide import WideLayout, read_wide
from panelcast.sources.outputs import write_csv
from panelcast.sources.scratch import materialize, create_temp_dir, create_temp_path
from panelcast.sources.tables import HOME_VALUES, PRICE_LINES


def filter_eligible_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Texas cities meeting the history and metro size thresholds, and write them as CSV."""
    eligible_df = eligibility.eligible_cities(HOME_VALUES.load(spark, data_dir))
    jobs.store_eligible(eligible_df, create_temp_dir(spark, "eligible"))
    return eligible_df.select(
        "row_no", "region_id", "region_name", "metro", "months_present", "metro_cities"
    )


def eligibility_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why the eligibility filter keeps or drops each source row."""
    reasons = eligibility.with_eligibility_reasons(HOME_VALUES.load(spark, data_dir))
    return reasons.select("row_no", "region_id", "months_present", "verdict")


def eligibility_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eligible rows and metros per state under alternative thresholds."""
    return eligibility.threshold_sweep(HOME_VALUES.load(spark, data_dir))


def build_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the long-format panel: one row per eligible source row and month."""
    eligible_df = eligibility.eligible_cities(HOME_VALUES.load(spark, data_dir))
    path = create_temp_dir(spark, "panel")
    jobs.store_panel(eligible_df.drop("months_present", "metro_cities"), path)
    return jobs.read_panel(spark, path)


def year_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known price per city and year, with its source month and row."""
    label = month_label(F.col("year"), F.col("month")).alias("month_label")
    return load_year_ends(spark, data_dir, "metro").select(
        "city_norm", "year", "price_level", label, "row_no", "metro"
    )


def city_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's annual prices as arrays for a history chart."""
    return snapshots.price_histories(load_year_ends(spark, data_dir))


def region_snapshot_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build matrices for all states, keyed by region ID to avoid city name collisions."""
    year_ends = annual.region_year_ends(HOME_VALUES.load(spark, data_dir))
    return snapshots.snapshots(year_ends, "region_id").select(
        "horizon", "region_id", "snapshot_year", *FEATURES, LABEL
    )


def monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum and forward growth for every month rather than only at year end."""
    wide_df = HOME_VALUES.load(spark, data_dir)
    return snapshots.snapshots_by_month(eligibility.eligible_cities(wide_df))


def sorted_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export matrices as CSV sorted by city and year, and read them back numbered in file order."""
    export_dir = create_temp_dir(spark, "export")
    jobs.store_sorted_csv(materialize(load_matrices(spark, data_dir)), export_dir)
    return jobs.read_sorted_csv(spark, export_dir).select(
        "horizon", "export_no", "city_norm", "snapshot_year", *FEATURES, LABEL
    )


def price_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the wide table through CSV and return the count and sum of each row's prices."""
    wide_df = HOME_VALUES.load(spark, data_dir)
    path = create_temp_dir(spark, "prices")
    write_csv(repartition_scan(wide_df, "row_no"), path)
    layout = WideLayout.of(wide_df)
    prices = F.filter(layout.cells(), is_finite).alias("prices")
    return (
        read_wide(spark, path, wide_df.schema)
        .select(*layout.others(), prices)
        .selectExpr(
            *layout.others(),
            "size(prices) AS months_present",
            "aggregate(prices, 0d, (total, price) -> total + price) AS price_sum",
        )
    )


def price_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps within each price series."""
    return quality.series_gaps(HOME_VALUES.load(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-positive prices and sudden jumps."""
    return quality.suspect_cells(HOME_VALUES.load(spark, data_dir))


def city_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct regions merged in the matrices because their names map to the same key."""
    return quality.key_collisions(HOME_VALUES.load(spark, data_dir))


def price_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the layout and validation status of each raw price file."""
    return exports.layout_report(
        exports.export_layouts(PRICE_LINES.load(spark, data_dir))
    )


def price_file_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all valid raw price files into one typed long-format table."""
    lines = PRICE_LINES.load(spark, data_dir)
    return exports.export_observations(lines, exports.export_layouts(lines))


def consolidate_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw files to one price per region and month, preferring the newest file."""
    lines = PRICE_LINES.load(spark, data_dir)
    return exports.consolidate_prices(lines, exports.export_layouts(lines))


def filter_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price file's eligible records and write them with that file's header."""
    lines = PRICE_LINES.load(spark, data_dir)
    return jobs.store_filtered_exports(lines, create_temp_path(spark, "filtered-files"))
