"""File utilities for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint that changes when the file or directory is rewritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}: {summary.getFileCount()} files, {summary.getLength()} bytes, at {mtime}"


def count_entries(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count a directory's direct children that match a glob; 0 if the directory is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return 0
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(fs.listStatus(hadoop_path, glob_filter))


def list_matching_names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """List the names of direct children that match a glob; empty if the directory is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    hadoop = spark._jvm.org.apache.hadoop
    statuses = fs.listStatus(hadoop_path, hadoop.fs.GlobFilter(pattern))
    # Fetch all paths as one string to avoid several Py4J round trips per entry.
    paths = spark._jvm.scala.Predef.genericWrapArray(
        hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return [
        entry.rpartition("/")[2] for entry in paths.mkString("\0").split("\0") if entry
    ]


def iter_file_sizes(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the name and size of each file in a directory, without recursing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if (status := statuses.next()).isFile():
            yield status.getPath().getName(), status.getLen()


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to an anchored, Spark-compatible regular expression."""
    compiled = getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern").compile(pattern)
    return rf"(?s)\A(?:{compiled.pattern()})\z"


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield direct child names in descending order; empty if the directory is missing."""
    fs, glob_path = resolve_hadoop_path(spark, join_path(folder, "*"))
    statuses = fs.globStatus(glob_path) or []
    return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of any non-marker file at or under a path, for format detection."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        return hadoop_path.getName()
    visible = (
        name
        for name in iter_names_descending(spark, path)
        if not name.startswith(("_", "."))
    )
    candidates = (find_data_file(spark, join_path(path, name)) for name in visible)
    return next(filter(None, candidates), None)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, creating parent directories as needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it doesn't exist, and return whether this call created it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def require_input(spark: SparkSession, path: str, what: str) -> None:
    """Raise a descriptive FileNotFoundError if the input is missing or only partially written."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Cannot find {what} at {path}")
    if fs.isDirectory(hadoop_path) and fs.exists(hadoop_path.suffix("/_temporary")):
        raise FileNotFoundError(f"Cannot use {what} at {path}: it is only half written")


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ValueError if the output path equals, contains or is nested under an input path."""
    for input_path in input_paths:
        if is_within(spark, input_path, output_path) or is_within(
            spark, output_path, input_path
        ):
            raise ValueError(
                f"The output {output_path} overlaps the input {input_path}"
            )


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` equals `folder` or is nested under it."""
    child, parent = (
        join_path(qualify_path(spark, name), "") for name in (path, folder)
    )
    return child.startswith(parent)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the same path as `qualify_path`, with special characters percent-encoded."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()
