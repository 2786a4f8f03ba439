"""Tests for seekable token files: round trips, selective reads and corruption handling."""

import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyarrow.fs import FileSystem
from pyspark.errors import PythonException

from panelcast.llm import token_files
from panelcast.llm.seekable import DamagedFile, TokenFileReader, TokenFileWriter
from panelcast.llm.token_files import read_token_files, write_token_files
from panelcast.llm.tokenizing import ID_TYPE, DocumentEncoder, tokenizer_file
from tests.comparison import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

WORD_BPE_FILE = "word_bpe_49k.json"
TOKEN_ROWS = [(4, [70_000, 2, 1]), (9, [1]), (None, [5] * 1000)]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder.from_file(tokenizer_file(WORD_BPE_FILE), end_id=1)


@pytest.fixture
def content():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4)
    for doc_id, ids in TOKEN_ROWS:
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return bytearray(stream.getvalue())


def test_standard_zstd_decoder_reads_token_ids(content):
    stream = zstandard.ZstdDecompressor().stream_reader(
        bytes(content), read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u4").tolist() == sum(
        (ids for _, ids in TOKEN_ROWS), []
    )


def test_corrupt_frame_is_detected_and_other_frames_stay_readable(content):
    # Deliberately corrupt the file by flipping a bit in the first document's first token ID.
    content[content.index((70_000).to_bytes(4, "little"))] ^= 1
    reader = TokenFileReader(pa.BufferReader(bytes(content)))
    assert (
        reader.doc_ids.to_pylist() == [4, 9, None]
        and reader.read(2).tolist() == [5] * 1000
    )
    with pytest.raises(DamagedFile, match="Frame 0"):
        reader.read(0)


@pytest.mark.parametrize("kept", [slice(0, 5), slice(0, -1), slice(1, None)])
def test_rejects_truncated_file(content, kept):
    with pytest.raises(DamagedFile):
        TokenFileReader(pa.BufferReader(bytes(content[kept])))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, encoder, library_ids
):
    rows = EDGE_CASE_ROWS + [(i, generate_text(i, 30 * (i % 7))) for i in range(200)]
    output_dir = tmp_path / "with space 100%"
    manifest = write_token_files(
        documents(spark, rows), str(output_dir), encoder, tokens_per_file=2000
    )
    assert manifest.count() == len(list(output_dir.glob("*.zst"))) > 8
    (output_dir / "tokens-000000-0000-lost.zst").write_bytes(
        b"what a lost executor left"
    )

    actual = collect_sorted(
        read_token_files(spark, str(output_dir)), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, id_buffers = zip(*actual)
    assert list(starts) == [0, *accumulate(lengths[:-1])]
    assert list(doc_ids) == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    decoded = zip(
        doc_ids, (np.frombuffer(buffer, ID_TYPE).tolist() for buffer in id_buffers)
    )
    assert sort_rows(decoded) == sort_rows(
        (doc_id, [*library_ids(WORD_BPE_FILE, t), 1]) for doc_id, t in rows
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), encoder)


def test_reads_only_frames_of_requested_documents(spark, tmp_path, encoder, configure):
    configure("spark.sql.shuffle.partitions", "2")
    rows = [(i, generate_text(i, 50)) for i in range(20)]
    write_token_files(documents(spark, rows), str(tmp_path), encoder)
    expected = [
        row
        for row in collect_sorted(read_token_files(spark, str(tmp_path)))
        if row[0] in (2, 5)
    ]

    # Deliberately corrupt the first frame of one file and all of the other.
    first, second = sorted(tmp_path.glob("*.zst"))
    first.write_bytes(b"broken" + first.read_bytes()[6:])
    second.write_bytes(b"broken")
    assert (
        collect_sorted(read_token_files(spark, str(tmp_path), doc_ids={5, 2, -8}))
        == expected
    )
    with pytest.raises(PythonException, match="DamagedFile: tokens-"):
        read_token_files(spark, str(tmp_path)).collect()


def test_resolves_viewfs_mounts_and_rejects_paths_workers_cannot_open(
    spark, tmp_path, encoder
):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    docs = documents(spark, [(1, "one text")])
    hadoop_conf.set("fs.viewfs.mounttable.tokens.link./data", tmp_path.as_uri())
    write_token_files(docs, "viewfs://tokens/data/corpus", encoder)
    assert collect_sorted(
        read_token_files(spark, "viewfs://tokens/data/corpus"), "doc_id"
    ) == [(1,)]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        ValueError, match="cannot open"
    ):
        patch.setattr(
            token_files, "_open_folder", lambda _: FileSystem.from_uri("unknown://host")
        )
        write_token_files(docs, str(tmp_path / "other"), encoder)


def test_empty_input_writes_no_token_files(spark, tmp_path, encoder):
    assert write_token_files(documents(spark, []), str(tmp_path), encoder).count() == 0
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == []
