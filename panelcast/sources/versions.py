"""Versioned directories whose contents are replaced atomically by publishing a new version.

    <path>/_versions/<draft>/           one version's data files, written once and never moved
    <path>/_commits/<number>+<draft>    an empty commit marker that publishes them

The highest-numbered commit points to the current version. A marker's name holds all its metadata,
and creating an empty file is atomic on every file system, including object stores. If a writer
fails at any point, readers see either the old or the new version, and active reads are unaffected.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import SparkSession

from panelcast.sources import files

logger = logging.getLogger(__name__)

_VERSIONS_DIR = "_versions"
_COMMITS_DIR = "_commits"
# Entries that Spark's table and model writers create directly in an output directory.
_SPARK_OUTPUT_GLOB = (
    "{part-*,_SUCCESS,_temporary,.*.crc,.spark-staging-*,*=*,metadata,stages}"
)


@dataclass(frozen=True)
class Version:
    """A published version: its number, its data directory, and whether it is current."""

    number: int
    folder: str
    is_current: bool


@dataclass(frozen=True)
class VersionedFolder:
    """A versioned directory. `subject` describes its contents in error messages."""

    spark: SparkSession
    path: str
    subject: str = "the table"

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first. After `withdraw`, none is current."""
        commits = self._commits()
        return [
            Version(
                number,
                files.join_path(self.path, _VERSIONS_DIR, draft_id),
                number == commits[-1][0],
            )
            for number, draft_id in commits
            if draft_id
        ]

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default. Raise if it does not exist."""
        versions = self.versions()
        for version in versions:
            if version.is_current if number is None else version.number == number:
                return version
        if versions and number is not None:
            hint = f"the latest is {versions[-1].number}"
            raise ValueError(f"There is no version {number} of {self.subject}; {hint}")
        raise FileNotFoundError(
            f"Cannot find {self.subject} at {self.path}: nothing is published"
        )

    @contextmanager
    def drafting(self) -> Iterator[str]:
        """Yield a new draft path that is invisible to readers and deleted if the block fails.

        Raises without modifying the target path if it contains anything other than job output.
        """
        self._require_replaceable()
        draft_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"
        draft_dir = files.join_path(self.path, _VERSIONS_DIR, draft_id)
        try:
            yield draft_dir
        except BaseException:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, draft_dir)
            fs.delete(hadoop_path, True)
            raise

    def publish(self, draft_dir: str) -> int:
        """Commit a finished draft or an earlier version's directory and return its new number."""
        return self._commit(draft_dir.rpartition("/")[2])

    def withdraw(self) -> bool:
        """Unpublish the current version and return whether there was one."""
        try:
            resolve_current_path(self.spark, self.path)
        except FileNotFoundError:
            return False
        self._require_replaceable()
        self._commit("")
        return True

    def abandoned_drafts(self) -> list[str]:
        """Return uncommitted draft directories, which are safe to delete when no job is running."""
        versions_dir = files.join_path(self.path, _VERSIONS_DIR)
        draft_ids = set(files.list_matching_names(self.spark, versions_dir, "*"))
        uncommitted_ids = draft_ids.difference(
            draft_id for _, draft_id in self._commits()
        )
        return [
            files.join_path(versions_dir, draft_id)
            for draft_id in sorted(uncommitted_ids)
        ]

    def is_plain(self) -> bool:
        """Return whether the path is unversioned, with its data files stored directly in it."""
        return not self._own_entries() or (
            not self._commits() and self._other_entries() > 0
        )

    def _commits(self) -> list[tuple[int, str]]:
        names = files.list_matching_names(
            self.spark, files.join_path(self.path, _COMMITS_DIR), "[0-9]*+*"
        )
        return sorted(
            (int(number), draft_id)
            for number, draft_id in (n.split("+") for n in names)
        )

    def _commit(self, draft_id: str) -> int:
        latest_number = max(self._commits(), default=[0])[0]
        for number in count(latest_number + 1):
            commit_prefix = files.join_path(self.path, _COMMITS_DIR, f"{number:09d}")
            # Only one concurrent writer can create the claim file for a given version number.
            if files.create_if_absent(self.spark, f"{commit_prefix}.claim"):
                files.write_text(self.spark, f"{commit_prefix}+{draft_id}", "")
                return number

    def _own_entries(self) -> int:
        paths = (
            files.join_path(self.path, name) for name in (_VERSIONS_DIR, _COMMITS_DIR)
        )
        return sum(files.exists(self.spark, path) for path in paths)

    def _other_entries(self) -> int:
        return files.count_entries(self.spark, self.path, "*") - self._own_entries()

    def _require_replaceable(self) -> None:
        spark_entry_count = files.count_entries(
            self.spark, self.path, _SPARK_OUTPUT_GLOB
        )
        if (
            files.is_file(self.spark, self.path)
            or self._other_entries() > spark_entry_count
        ):
            raise FileExistsError(
                f"Will not replace {self.path}: it holds files that no job wrote"
            )
        if spark_entry_count:
            logger.warning(
                "The files directly in %s stay, but are now out of date", self.path
            )


def resolve_current_path(
    spark: SparkSession, path: str, description: str = "the table"
) -> str:
    """Return the directory of an input's current version, or `path` itself if it is unversioned.

    Raises a descriptive error if the input is missing or its write is incomplete.
    """
    folder = VersionedFolder(spark, path, description)
    current_path = (
        path
        if files.is_file(spark, path) or folder.is_plain()
        else folder.version().folder
    )
    files.require_input(spark, current_path, description)
    return current_path


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a draft path to write to, and publish it as the current version on success."""
    folder = VersionedFolder(spark, path)
    with folder.drafting() as draft_dir:
        yield draft_dir
    folder.publish(draft_dir)
