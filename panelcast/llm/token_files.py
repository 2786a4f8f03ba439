"""Read and write a tokenized corpus as a folder of seekable files, sorted by document ID.

Each task writes the files for one ID range, using names unique to the task attempt. Spark then
commits a manifest of the files from successful attempts. Readers only open files in the manifest,
so orphaned files from a lost executor are never read.

Executors open the files through PyArrow: the folder may be on a shared mount, HDFS, S3 or GCS, or
behind a mount table. PyArrow reads its credentials from the environment, not from the Spark config.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    build_binary_column,
    counts_to_offsets,
    find_run_offsets,
)
from panelcast.llm.documents import sanitized_text
from panelcast.llm.memo import CACHE_SLICE_BYTES
from panelcast.llm.seekable import DamagedFile, TokenFileReader, TokenFileWriter
from panelcast.llm.tasks import map_batches, slices
from panelcast.llm.tokenizing import ID_TYPE, DocumentEncoder
from panelcast.operators.ordering import OrderedGroups
from panelcast.operators.skew import get_shuffle_partitions
from panelcast.sources import files
from panelcast.sources.scratch import materialize_parquet

_MANIFEST_NAME = "manifest"
_FILE_METADATA_SCHEMA = "part long, file_no long, n_docs long, n_tokens long, first_id long, last_id long, file string"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1 << 20
_MAX_DOCUMENTS_PER_FILE = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    tokens_per_file: int = 1 << 28,
) -> DataFrame:
    """Tokenize documents into a new or empty folder, and return the manifest.

    A null or empty text is stored as just the end token. Each document is one frame regardless of
    length, and a file rolls over after the document that reaches its limit. Rows with duplicate IDs
    are all stored, ordered by text hash, and null IDs sort last. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.count_entries(spark, folder, "*"):
        raise FileExistsError(
            f"Will not write token files to {folder}: it is not empty"
        )
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    uri = _resolve_worker_uri(spark, folder)
    encoder_broadcast = spark.sparkContext.broadcast(encoder)

    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    # Sort by source partition last so that range boundaries can fall between identical rows.
    keyed_df = texts_df.withColumns(
        {"tie": F.xxhash64("text"), "source": F.spark_partition_id()}
    )
    sort_cols = [F.asc_nulls_last("doc_id"), "tie", "source"]
    written_df = map_batches(
        keyed_df.repartitionByRange(
            get_shuffle_partitions(spark), *sort_cols
        ).sortWithinPartitions(*sort_cols),
        lambda batches: _write_partition(
            batches, uri, encoder_broadcast.value, tokens_per_file
        ),
        _FILE_METADATA_SCHEMA,
    )

    metadata_df = materialize_parquet(
        written_df.withColumn("corpus", F.lit(0)), "token-files"
    )
    ordered_files = OrderedGroups.of(metadata_df, ["corpus"], ["part", "file_no"])
    manifest_df = ordered_files.running_sums(end=F.col("n_tokens")).result()
    manifest_df = manifest_df.selectExpr(
        "file", "end - n_tokens AS start", "n_tokens", "n_docs", "first_id", "last_id"
    )
    manifest_df.write.parquet(files.join_path(folder, _MANIFEST_NAME))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `file` with its token offset (`start`), counts and document ID range."""
    path = files.join_path(folder, _MANIFEST_NAME)
    files.require_input(spark, path, "the manifest of the token files")
    return spark.read.parquet(path)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (token offset), `n_tokens` and binary `ids`.

    With `doc_ids`, files are pruned by ID range and only matching frames are decompressed. Unknown
    IDs return no rows. A corrupt file fails the job with an error that names the file.
    """
    uri = _resolve_worker_uri(spark, folder)
    sorted_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    doc_ids_broadcast = spark.sparkContext.broadcast(sorted_ids)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            try:
                yield from _read_file(uri, entry, doc_ids_broadcast.value)
            except DamagedFile as error:
                raise DamagedFile(f"{entry['file']}: {error}") from error

    manifest_df = read_manifest(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    return map_batches(manifest_df, read_partition, _DOCUMENT_SCHEMA)


def _resolve_worker_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a folder's URI through any mount table, failing fast if PyArrow cannot open it."""
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    uri = hadoop_fs.resolvePath(hadoop_path).toString()
    try:
        arrow_fs, path = _open_folder(uri)
        if arrow_fs.get_file_info(path).type != FileType.Directory:
            raise FileNotFoundError("it finds no folder there")
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"PyArrow cannot open {uri} for token files: {error}"
        ) from error
    return uri


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _iter_encoded_documents(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in slices(batches, slice_bytes=CACHE_SLICE_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        yield from zip(batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]))


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    encoder: DocumentEncoder,
    tokens_per_file: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents, yielding each file's metadata after the file is closed."""
    arrow_fs, folder = _open_folder(uri)
    partition_id = TaskContext.get().partitionId()
    documents = _iter_encoded_documents(batches, encoder)
    for file_no, first_document in enumerate(documents):
        file_name = (
            f"tokens-{partition_id:06d}-{file_no:04d}-{uuid.uuid4().hex[:12]}.zst"
        )
        with arrow_fs.open_output_stream(
            files.join_path(folder, file_name), None, 1 << 20
        ) as stream:
            writer = TokenFileWriter(
                stream, id_bytes=2 if encoder.largest_id < 1 << 16 else 4
            )
            for n_docs, document in enumerate(chain([first_document], documents), 1):
                writer.add(*document)
                if (
                    writer.n_tokens >= tokens_per_file
                    or n_docs == _MAX_DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        id_range = pc.min_max(pa.array(writer.doc_ids, pa.int64())).as_py()
        metadata = {
            "part": partition_id,
            "file_no": file_no,
            "n_docs": n_docs,
            "n_tokens": writer.n_tokens,
        }
        metadata |= {"first_id": id_range["min"], "last_id": id_range["max"]}
        columns = {
            key: pa.array([value], pa.int64()) for key, value in metadata.items()
        }
        yield pa.record_batch({**columns, "file": [file_name]})


def _read_file(
    uri: str, entry: dict, doc_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    if doc_ids is not None:
        if entry["first_id"] is None:
            return
        start = np.searchsorted(doc_ids, entry["first_id"])
        doc_ids = doc_ids[
            start : np.searchsorted(doc_ids, entry["last_id"], side="right")
        ]
        if not len(doc_ids):
            return
    arrow_fs, folder = _open_folder(uri)
    with arrow_fs.open_input_file(files.join_path(folder, entry["file"])) as file:
        reader = TokenFileReader(file)
        frames = np.arange(len(reader.doc_ids))
        if doc_ids is not None:
            frames = np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(doc_ids)))
        lengths = np.diff(reader.starts)[frames]
        for start, end in pairwise(
            find_run_offsets(counts_to_offsets(lengths)[:-1] // _TOKENS_PER_BATCH)
        ):
            batch_frames = frames[start:end]
            token_ids = np.concatenate(
                [reader.read(frame) for frame in batch_frames.tolist()], dtype=ID_TYPE
            )
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids.take(batch_frames),
                    "start": entry["start"] + reader.starts[batch_frames],
                    "n_tokens": lengths[start:end],
                    "ids": build_binary_column(
                        token_ids, counts_to_offsets(lengths[start:end])
                    ),
                }
            )
