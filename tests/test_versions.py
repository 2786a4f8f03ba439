"""Test that output versions are published atomically, so readers always see a complete table."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from panelcast.sources import files
from panelcast.sources.outputs import list_versions, read_parquet
from panelcast.sources.versions import VersionedFolder, resolve_current_path, replacing
from tests.comparison import collect_sorted


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the writer process."""


def publish_text(spark, path, text):
    with replacing(spark, str(path)) as staging_dir:
        for name in ("part-0", "part-1"):
            files.write_text(spark, files.join_path(staging_dir, name), text)


def read_texts(spark, path):
    return [
        part.read_text()
        for part in Path(resolve_current_path(spark, str(path))).glob("part-*")
    ]


@pytest.mark.parametrize("steps", range(5))
def test_publish_is_atomic_when_writer_crashes_at_any_step(
    spark, tmp_path, monkeypatch, steps
):
    publish_text(spark, tmp_path, "old")
    remaining_steps = iter(range(steps))

    def inject_crash(write_fn):
        def wrapper(*args):
            if next(remaining_steps, None) is None:
                raise SimulatedCrash
            return write_fn(*args)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        for name in ("write_text", "create_if_absent"):
            patch.setattr(files, name, inject_crash(getattr(files, name)))
        publish_text(spark, tmp_path, "new")
        raise SimulatedCrash
    assert read_texts(spark, tmp_path) == ["new" if steps == 4 else "old"] * 2

    publish_text(spark, tmp_path, "next")
    assert read_texts(spark, tmp_path) == ["next"] * 2


def test_reads_are_consistent_during_concurrent_publishes(spark, tmp_path):
    publish_text(spark, tmp_path, "first")
    with ThreadPoolExecutor(3) as pool:
        futures = [
            pool.submit(publish_text, spark, tmp_path, str(i)) for i in range(12)
        ]
        while not all(future.done() for future in futures):
            first_text, second_text = read_texts(spark, tmp_path)
            assert first_text == second_text != ""
    assert len(VersionedFolder(spark, str(tmp_path)).versions()) == 13


def test_unpublished_version_is_listed_but_not_readable(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.drafting() as staging_dir:
        spark.range(1).write.parquet(staging_dir)
    with pytest.raises(FileNotFoundError, match="the panel .* nothing is published"):
        read_parquet(spark, str(tmp_path), "the panel")

    for text in ("one", "two"):
        publish_text(spark, tmp_path, text)
    versions = collect_sorted(list_versions(spark, str(tmp_path)))
    assert [row[:2] for row in versions] == [
        (None, "abandoned"),
        (1, "earlier"),
        (2, "current"),
    ]
    assert versions[0][2] == staging_dir


def test_unversioned_table_is_read_until_first_publish(spark, tmp_path, caplog):
    path = str(tmp_path / "table")
    spark.range(1).write.parquet(path)
    with replacing(spark, path) as staging_dir:
        spark.range(7, 8).selectExpr("id", "1 AS part").write.parquet(
            staging_dir, partitionBy="part"
        )
        assert collect_sorted(read_parquet(spark, path)) == [(0,)]
    assert (
        collect_sorted(read_parquet(spark, path)) == [(7, 1)]
        and "out of date" in caplog.text
    )


def test_withdrawn_output_is_unavailable_until_republished(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "model"))
    assert not folder.withdraw()
    publish_text(spark, folder.path, "old")
    assert folder.withdraw() and not folder.withdraw()
    with pytest.raises(FileNotFoundError):
        resolve_current_path(spark, folder.path)
    folder.publish(folder.version(1).folder)
    assert read_texts(spark, folder.path) == ["old"] * 2
