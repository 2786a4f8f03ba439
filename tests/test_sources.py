"""Test ordered file reads, safe output overwrites and batch writes to keyed tables."""

import csv
import io
import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from panelcast.sources import files, scratch
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.outputs import read_parquet, write_csv, write_parquet
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.storage import current

PRICE_SCHEMA = "key string, version int, price int"


def test_write_replaces_previous_output_but_not_unrelated_files(spark, tmp_path):
    output_dir = tmp_path / "new" / "folder"
    assert write_csv(spark.range(9), str(output_dir)) == 9
    assert write_parquet(spark.range(0), str(output_dir)) == 0
    assert not list(current(output_dir).rglob("*.csv"))
    assert list(output_dir.glob("_versions/*/*.csv"))
    (output_dir / "notes.txt").write_text("mine")
    for path in (output_dir, output_dir / "notes.txt", tmp_path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (output_dir / "notes.txt").read_text() == "mine"


def test_failed_write_preserves_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "table")
    write_parquet(spark.range(3), output_dir)
    with pytest.raises(PySparkException):
        write_parquet(
            spark.range(1).select(F.raise_error("stop").cast("int").alias("id")),
            output_dir,
        )
    assert collect_sorted(read_parquet(spark, output_dir)) == [(0,), (1,), (2,)]
    assert [path.name for path in tmp_path.iterdir()] == ["table"]
    assert list(tmp_path.glob("table/_versions/*")) == [current(output_dir)]


def test_output_must_not_overlap_input(spark):
    files.require_disjoint_paths(spark, "/data/prices-out", "/data/prices")
    for output_dir in ("/data", "file:/data/prices/", "/data/prices/out"):
        with pytest.raises(ValueError):
            files.require_disjoint_paths(spark, output_dir, "/data/prices")


def test_rejects_partially_written_input(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="half written"):
        files.require_input(spark, str(tmp_path), "the panel")


def test_temp_dir_is_created_under_checkpoint_dir(spark):
    assert files.is_within(
        spark,
        scratch.create_temp_dir(spark, "trial"),
        spark.conf.get(scratch.CHECKPOINT_SETTING),
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        PRICE_SCHEMA,
        ["key"],
        ["version"],
        live="price IS NOT NULL",
    )


def test_upsert_keeps_highest_version_and_retains_tombstones(spark, table):
    assert table.read().count() == 0
    table.apply("first", make_df(spark, PRICE_SCHEMA, [("a", 2, 20), ("b", 2, None)]))
    table.apply(
        "second/try.1", make_df(spark, PRICE_SCHEMA, [("a", 3, 30), ("c", 1, 10)])
    )
    table.compact()
    table.apply("late", make_df(spark, PRICE_SCHEMA, [("a", 1, 10), ("b", 1, 10)]))
    table.apply("second/try.1", make_df(spark, PRICE_SCHEMA, [("d", 9, 90)]))
    assert collect_sorted(table.read()) == [("a", 3, 30), ("c", 1, 10)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert len(table.unused_folders()) == 2


def test_table_auto_compacts_above_max_parts(spark, tmp_path):
    log_table = KeyedTable(spark, str(tmp_path), "id bigint", keys=(), max_parts=2)
    for i in (0, 1, 2, 1, 3):
        log_table.apply(f"delivery-{i}", spark.range(i, i + 1))
    assert collect_sorted(log_table.read()) == [(0,), (1,), (2,), (3,)]
    assert len(log_table.unused_folders()) == 3


def test_small_batches_do_not_rewrite_large_part(spark, tmp_path):
    log_table = KeyedTable(spark, str(tmp_path), "id bigint", keys=(), max_parts=3)
    log_table.apply("large", spark.range(-50_000, 0))
    large_files = set(log_table.read().inputFiles())
    for i in range(7):
        log_table.apply(f"small-{i}", spark.range(i, i + 1))
    assert (
        large_files < set(log_table.read().inputFiles())
        and log_table.read().count() == 50_007
    )
    assert len({Path(file).parent for file in log_table.read().inputFiles()}) <= 3


def test_key_lookup_prunes_buckets(spark, table):
    table = replace(table, bucket_by=["key"])
    table.apply(
        "all",
        make_df(
            spark, PRICE_SCHEMA, [(key, 1, 1) for key in [None, *"abcdefghijklmn"]]
        ),
    )
    table.apply("some", make_df(spark, PRICE_SCHEMA, [("a", 2, 2), ("b", 2, None)]))
    matched_df = replace(table, buckets=5).matching(
        make_df(spark, "key string", [("a",)])
    )
    assert collect_sorted(matched_df) == [("a", 2, 2)]
    assert len({Path(file).parent.name for file in matched_df.inputFiles()}) == 1
    table.compact()
    keys_df = make_df(spark, "key string", [("b",), (None,), ("unknown",)])
    assert (
        collect_sorted(table.matching(keys_df)) == [(None, 1, 1)]
        and table.read().count() == 14
    )


def test_failed_batch_leaves_table_unchanged(spark, table):
    table.apply("first", make_df(spark, PRICE_SCHEMA, [("a", 1, 10)]))
    updates_df = make_df(spark, PRICE_SCHEMA, [("a", 2, 20)]).repartition(2)
    with pytest.raises(PySparkException):
        table.apply(
            "second", updates_df.withColumn("price", F.raise_error("stop").cast("int"))
        )
    assert collect_sorted(table.read()) == [("a", 1, 10)]
    table.apply("second", updates_df)
    assert collect_sorted(table.read()) == [("a", 2, 20)]
