"""Streaming jobs over the price release feed. Late-arriving rows are never dropped."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import (
    parse_month_label,
    label_year,
    month_label,
    to_utc_date,
)
from panelcast.functions.numbers import finite_or_null
from panelcast.prices.wide import read_wide
from panelcast.releases.stores import BASE, change_table, quarantine_table
from panelcast.releases.updates import (
    NAME_SCHEMA,
    NAME_VERSION_COLUMNS,
    base_years,
    is_valid,
    latest_names,
    upsert_year_prices,
    published_names,
    source_names,
    valid_changes,
    latest_changes,
)
from panelcast.sources.files import join_path, read_text, write_text
from panelcast.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import PRICE_UPDATES
from panelcast.streaming.forecaster import Forecaster
from panelcast.streaming.runner import (
    AVAILABLE_NOW,
    StreamSettings,
    make_upsert_handler,
    start,
    await_all_streams,
)


def get_year_end_table(spark: SparkSession, store_path: str) -> KeyedTable:
    """Return the table maintained by `track_year_ends`."""
    return KeyedTable(
        spark,
        join_path(store_path, "year_ends"),
        "region_id bigint, year int, month_label string, price_level double, months_present int",
        ["region_id", "year"],
        live="months_present > 0",
    )


def track_year_ends(
    spark: SparkSession,
    feed_path: str,
    store_path: str,
    pace: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the last price per region and year, and quarantine invalid updates."""
    feed_df = PRICE_UPDATES.stream(spark, feed_path, pace.files_per_batch)
    table = get_year_end_table(spark, store_path)
    upsert_quarantine = make_upsert_handler(
        quarantine_table(spark, join_path(store_path, "quarantine"))
    )

    def quarantine_batch(batch_name: str, invalid_df: DataFrame) -> None:
        upsert_quarantine(batch_name, invalid_df.distinct())

    await_all_streams(
        start(
            running_year_ends(feed_df),
            make_upsert_handler(table),
            store_path,
            "year_ends",
            pace,
        ),
        start(
            feed_df.where(~is_valid()), quarantine_batch, store_path, "quarantine", pace
        ),
    )
    return table.read()


def running_year_ends(updates_df: DataFrame) -> DataFrame:
    """Return the last priced month per region and year; `months_present` is 0 if none remains.

    The aggregation state holds the latest update for each of the twelve months, so the result can
    fall back to an earlier month when the last price is withdrawn.
    """
    label = F.col("month_label")
    latest_updates_sql = ", ".join(
        f"max(if(month = {month}, struct(published_at, update_id, month, zhvi), NULL))"
        for month in range(1, 13)
    )
    priced_months = F.expr(
        f"filter(array({latest_updates_sql}), winner -> winner.zhvi IS NOT NULL)"
    )
    last_priced = F.try_element_at("priced", F.lit(-1))
    return (
        valid_changes(updates_df)
        .withColumn("month", parse_month_label(label))
        .groupBy("region_id", label_year(label).alias("year"))
        .agg(priced_months.alias("priced"))
        .select(
            "region_id",
            "year",
            month_label(F.col("year"), last_priced["month"]).alias("month_label"),
            last_priced["zhvi"].alias("price_level"),
            F.size("priced").alias("months_present"),
        )
    )


def get_forecast_table(spark: SparkSession, store_path: str) -> KeyedTable:
    """Return the table maintained by `track_forecasts`."""
    return KeyedTable(
        spark,
        join_path(store_path, "forecasts"),
        "region_id bigint, snapshot_year int, price_level double, price_momentum_3y double,"
        " predicted_cagr double",
        ["region_id"],
        live="price_level IS NOT NULL",
    )


def track_forecasts(
    spark: SparkSession,
    feed_path: str,
    base_path: str,
    model_path: str,
    store_path: str,
    horizon: int = 5,
    pace: StreamSettings = AVAILABLE_NOW,
    buckets: int = DEFAULT_BUCKETS,
    figures_path: str | None = None,
) -> DataFrame:
    """Maintain one forecast per region, bootstrapped from a wide base table.

    Each batch recomputes only the affected regions and deletes those left without a price.
    Prices are bucketed by region, so a batch reads only the buckets that contain its regions.

    Extra model features come from the yearly data at `figures_path`, joined on each region's latest
    name. The model and features are loaded once at startup. If either has changed since the last
    run, all forecasts are recomputed before the stream resumes.
    """
    feed_df = PRICE_UPDATES.stream(spark, feed_path, pace.files_per_batch)
    forecaster = Forecaster.load(spark, model_path, figures_path, horizon, buckets)
    forecasts = get_forecast_table(spark, store_path)
    bucket_spec = {"bucket_by": ["region_id"], "buckets": buckets}
    changes = replace(
        change_table(spark, join_path(store_path, "changes")), **bucket_spec
    )
    base = KeyedTable(
        spark,
        join_path(store_path, BASE),
        "region_id bigint, year int, prices array<double>",
        ["region_id", "year"],
        **bucket_spec,
    )
    names = KeyedTable(
        spark,
        join_path(store_path, "names"),
        NAME_SCHEMA,
        ["region_id"],
        NAME_VERSION_COLUMNS,
        **bucket_spec,
    )

    def apply_batch(batch_name: str, updates_df: DataFrame) -> None:
        make_upsert_handler(changes)(batch_name, latest_changes(updates_df))
        names.apply(batch_name, latest_names(published_names(updates_df)))
        regions_df = materialize(
            valid_changes(updates_df).select("region_id").distinct()
        )
        year_prices_df = upsert_year_prices(
            base.matching(regions_df), changes.matching(regions_df)
        )
        forecasts_df = forecaster.forecast(year_prices_df, names.matching(regions_df))
        make_upsert_handler(forecasts)(
            batch_name, forecasts_df.join(regions_df, "region_id", "right")
        )

    if not names.has(BASE):
        wide_df = read_wide(spark, base_path)
        base.apply(BASE, base_years(wide_df))
        names.apply(BASE, latest_names(source_names(wide_df)))
    fingerprint_file = join_path(store_path, "forecast_origin.txt")
    if read_text(spark, fingerprint_file) != forecaster.origin:
        # Clear the fingerprint first, so an interrupted refresh can't leave a stale one behind.
        write_text(spark, fingerprint_file, "")
        all_prices_df = upsert_year_prices(base.read(), changes.read())
        forecasts.apply(
            f"all-{uuid.uuid4().hex}", forecaster.forecast(all_prices_df, names.read())
        )
        write_text(spark, fingerprint_file, forecaster.origin)
    await_all_streams(start(feed_df, apply_batch, store_path, "forecasts", pace))
    return forecasts.read()


def get_monitor_table(spark: SparkSession, store_path: str) -> KeyedTable:
    """Return the table maintained by `monitor_releases`."""
    return KeyedTable(
        spark,
        join_path(store_path, "release_counts"),
        "metro string, published_on date, updates bigint, invalid bigint, withdrawn bigint,"
        " non_positive bigint",
        ["metro", "published_on"],
    )


def monitor_releases(
    spark: SparkSession,
    feed_path: str,
    store_path: str,
    pace: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of updates and data quality issues per metro and publication date."""
    feed_df = PRICE_UPDATES.stream(spark, feed_path, pace.files_per_batch)
    table = get_monitor_table(spark, store_path)
    await_all_streams(
        start(
            release_counts(feed_df),
            make_upsert_handler(table),
            store_path,
            "release_counts",
            pace,
        )
    )
    return table.read()


def release_counts(updates_df: DataFrame) -> DataFrame:
    """Count distinct updates per metro and UTC date: total, invalid, withdrawn and non-positive."""
    price = finite_or_null(F.col("zhvi"))
    issue_type = (
        F.when(~is_valid(), "invalid")
        .when(price.isNull(), "withdrawn")
        .when(price <= 0, "non_positive")
    )
    classified_df = updates_df.select(
        "update_id",
        F.coalesce("metro", F.lit("")).alias("metro"),
        to_utc_date(F.col("published_at")).alias("published_on"),
        issue_type.alias("fault"),
    )
    issue_types = ("invalid", "withdrawn", "non_positive")
    return (
        classified_df.dropDuplicates(["update_id"])
        .groupBy("metro", "published_on")
        .agg(
            F.count("*").alias("updates"),
            *[F.count_if(F.col("fault") == name).alias(name) for name in issue_types],
        )
    )
