"""Tests for reading downloaded archives, checked against a pure-Python reference decoder."""

import gzip
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tallyseq.sources import archives, schemas
from tallyseq.sources.archives import decode_files, read_plain_files
from tests.plain_decoding import read_cached_files, reference_decode_lines
from tests.support import assert_same_rows, parametrize_queries, frame


@parametrize_queries("read_archive_lines")
def test_lines_match_reference_decoder(data, result):
    assert_same_rows(result, reference_decode_lines(data).select(result.column_names))


def test_file_larger_than_a_batch_is_fully_read(spark):
    text = "".join(f"{line_no}\t{'7' * 500}\n" for line_no in range(1, 40_001))
    lines = decode_files(
        frame(spark, [("big.txt.gz", gzip.compress(text.encode()))], schemas.FILES)
    )
    line_no_matches = F.substring_index("line_text", "\t", 1) == F.col("line_no")
    assert tuple(lines.agg(F.count("*"), F.bool_and(line_no_matches)).first()) == (
        40_000,
        True,
    )


def test_large_downloads_are_streamed_from_their_paths(
    spark, data_folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "_MOST_HELD_BYTES", 10)
    monkeypatch.setattr(archives, "_COMPRESSED_BYTES_PER_STEP", 1)
    data = data_folders["made_up"]
    downloads = Path(tmp_path, "my downloads")
    downloads.mkdir()
    for file in read_cached_files(data):
        (downloads / file["file_name"]).write_bytes(file["file_bytes"])
    files = archives.read_archive_folder(spark, str(downloads), largest_loaded=0)
    assert files.filter("length(file_bytes) > 0").isEmpty()
    lines = archives.filter_readable_lines(decode_files(files))
    assert_same_rows(lines, reference_decode_lines(data).select(lines.columns))


def test_uncompressed_files_preserve_lines_and_numbering_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 997)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    # Synthetic input covering every line ending, blank lines and invalid UTF-8.
    line_endings = [b"\n", b"\r\n", b"\r", b"\r\n\n", b"\xe7\xb5\n", "é\n".encode()]
    long_content = b"".join(
        b"%d%b" % (index, line_endings[index % 6]) for index in range(3_000)
    )
    files = {
        "GSE1 a+b%.txt": long_content + b"no line end",
        "GSE2.txt": b"\xff\n",
        "GSE3.txt": b"a\nb",
        "GSE4.txt": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    expected = decode_files(frame(spark, files.items(), schemas.FILES))
    assert_same_rows(
        read_plain_files(session, tmp_path).select(*expected.columns), expected
    )
