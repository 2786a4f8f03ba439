"""Test streaming jobs with out-of-order, overlapping batches and crashes before commit."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelcast.plans.shared import stage_matrices
from panelcast.releases.stores import quarantine_table
from panelcast.sources import tables
from panelcast.sources.keyed_table import KeyedTable
from panelcast.streaming import prices, requests, schools
from panelcast.streaming.runner import StreamSettings
from tests.awkward_tables import write_tables
from tests.builders import save
from tests.comparison import assert_same_table, run_reference_sql, collect_sorted

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def endure(data_dir, tmp_path, monkeypatch):
    """Run a stream, crash it between write and commit, then restart it and verify its output."""

    def run_with_restart(query_name, source_table, job):
        rows = pq.read_table(source_table.path(data_dir))
        rows = rows.take(random.Random(2).sample(range(rows.num_rows), rows.num_rows))
        batch_size = rows.num_rows // 3
        feed_dir = tmp_path / "feed"
        store_dir = str(tmp_path / "store")
        save(rows.slice(0, batch_size), feed_dir / "a.parquet")
        job(str(feed_dir), store_dir)

        save(rows.slice(batch_size - 2, batch_size + 2), feed_dir / "b.parquet")
        os.utime(
            save(rows.slice(2 * batch_size), feed_dir / "dated-long-ago.parquet"),
            (1e9, 1e9),
        )
        original_apply = KeyedTable.apply

        def apply_then_fail(self, batch_id, df):
            original_apply(self, batch_id, df)
            if self.path.startswith(store_dir):
                raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "apply", apply_then_fail)
            job(str(feed_dir), store_dir)
        assert_same_table(
            job(str(feed_dir), store_dir).toArrow(),
            run_reference_sql(query_name, data_dir),
        )
        return store_dir

    return run_with_restart


def test_year_end_stream_recovers_from_crash(spark, endure):
    def run_job(feed_dir, store_dir):
        return prices.track_year_ends(spark, feed_dir, store_dir, ONE_FILE_PER_BATCH)

    store_dir = endure("stream_year_end_prices", tables.PRICE_UPDATES, run_job)
    assert quarantine_table(spark, f"{store_dir}/quarantine").read().count() == 7
    assert not spark.streams.active


def test_forecast_stream_recovers_from_crash(spark, data_dir, endure):
    base_path = tables.HOME_VALUES.path(data_dir)
    model_path = tables.MODEL_LEAVES.path(data_dir)

    def run_job(feed_dir, store_dir):
        return prices.track_forecasts(
            spark, feed_dir, base_path, model_path, store_dir, pace=ONE_FILE_PER_BATCH
        )

    endure("stream_region_forecasts", tables.PRICE_UPDATES, run_job)


def test_single_region_batch_reads_one_bucket(spark, data_dir, tmp_path, monkeypatch):
    input_files = []
    original_matching = KeyedTable.matching

    def matching_spy(table, keys_df):
        matched_df = original_matching(table, keys_df)
        input_files.extend(matched_df.inputFiles())
        return matched_df

    monkeypatch.setattr(KeyedTable, "matching", matching_spy)
    feed_path = save(
        pq.read_table(tables.PRICE_UPDATES.path(data_dir))[:1],
        tmp_path / "feed.parquet",
    )
    base_path = tables.HOME_VALUES.path(data_dir)
    model_path = tables.MODEL_LEAVES.path(data_dir)
    prices.track_forecasts(
        spark, feed_path, base_path, model_path, str(tmp_path / "store")
    )
    assert len({Path(file).parent.name for file in input_files}) == 1
    assert len(list(tmp_path.glob("store/base/*/bucket=*"))) > 5


def test_state_store_uses_configured_partition_count(spark, data_dir, tmp_path):
    feed_path = tables.PRICE_UPDATES.path(data_dir)
    prices.monitor_releases(
        spark, feed_path, str(tmp_path), StreamSettings(state_partitions=3)
    )
    assert len(list(tmp_path.glob("progress/release_counts/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_release_monitor_stream_recovers_from_crash(spark, endure):
    def run_job(feed_dir, store_dir):
        return prices.monitor_releases(spark, feed_dir, store_dir, ONE_FILE_PER_BATCH)

    endure("stream_release_monitor", tables.PRICE_UPDATES, run_job)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_education_index_stream_recovers_from_crash(spark, endure):
    def run_job(feed_dir, store_dir):
        return schools.track_index(spark, feed_dir, store_dir, ONE_FILE_PER_BATCH)

    store_dir = endure("stream_education_index", tables.SCHOOL_RESULTS, run_job)
    assert collect_sorted(
        schools.get_quarantine_table(spark, store_dir).read(), "result_id", "verdict"
    ) == [
        (3, "bad_enrollment"),
        (9, "no_year"),
        (10, "bad_enrollment"),
        (11, "bad_score"),
        (12, "bad_score"),
        (13, "bad_enrollment"),
    ]


def test_city_prediction_stream_recovers_from_crash(spark, data_dir, endure):
    matrices_dir = stage_matrices(spark, data_dir)
    model_path = tables.MODEL_LEAVES.path(data_dir)

    def run_job(feed_dir, store_dir):
        return requests.answer_stream(
            spark, feed_dir, matrices_dir, model_path, store_dir, ONE_FILE_PER_BATCH
        )

    endure("stream_city_predictions", tables.FORECAST_REQUESTS, run_job)
