"""Readers that decode downloaded series files, plain or gzip, into numbered lines of text."""

import codecs
import functools
import io
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyseq.scaling.lookup import attach
from tallyseq.scaling.ordering import running_sum, with_running_aggregates
from tallyseq.sources.scratch import materialize

GZIP_SUFFIX = ".gz"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSED_BYTES_PER_STEP = 16 * 1024
_CHARACTERS_PER_BATCH = 8 * 1024 * 1024
# A gzip file whose decompressed size exceeds this is validated in one pass and streamed in a second.
_MOST_HELD_BYTES = 64 * 1024 * 1024


def read_archive_folder(
    spark: SparkSession, folder: str, largest_loaded: int = 64 * 1024 * 1024
) -> DataFrame:
    """Read a download folder into rows of file_name, series_id, fetched_at, file_bytes and file_uri.

    Files over ``largest_loaded`` bytes are not loaded; ``decode_files`` streams them from their file_uri.
    """
    scan_df = spark.read.format("binaryFile").load(folder)
    metadata_cols = extract_file_name("_metadata.file_path").alias(
        "file_name"
    ), to_utc_timestamp_ntz("modificationTime").alias("fetched_at")
    small_files_df = scan_df.filter(F.col("length") <= largest_loaded).select(
        *metadata_cols, F.col("content").alias("file_bytes")
    )
    large_files_df = scan_df.filter(F.col("length") > largest_loaded).select(
        *metadata_cols, F.col("_metadata.file_path").alias("file_uri")
    )
    non_empty_df = small_files_df.unionByName(large_files_df, allowMissingColumns=True)
    # Spark lists zero-byte files but does not scan them. Add them back so that empty downloads are reported.
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(scan_df.inputFiles(), pa.string())})
    )
    placeholders_df = listing_df.select(
        extract_file_name("uri").alias("file_name"), F.lit(b"").alias("file_bytes")
    )
    files_df = non_empty_df.unionByName(
        placeholders_df.join(non_empty_df, "file_name", "left_anti"),
        allowMissingColumns=True,
    )
    return files_df.withColumn("series_id", extract_series_id("file_name"))


def read_plain_files(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed series files from a folder or glob into series_lines rows.

    Unlike ``decode_files``, which reads each file in one task, this splits files of any size into blocks. Lines are
    numbered within each block, then offset by the line count of the file's preceding blocks.
    """
    scan_df = spark.read.text(str(path)).select(
        extract_file_name("_metadata.file_path").alias("file_name"),
        to_utc_timestamp_ntz("_metadata.file_modification_time").alias("fetched_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.make_valid_utf8("value").alias("line_text"),
    )
    lines_df = materialize(scan_df)
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.min("row").alias("first_row"), F.count("*").alias("n_lines")
    )
    blocks_df = with_running_aggregates(
        blocks_df, ["file_name"], ["block"], lines_before=running_sum("n_lines")
    )
    line_no = F.col("lines_before") + F.col("row") - F.col("first_row") + 1
    return attach(lines_df, blocks_df, ["file_name", "block"]).select(
        "file_name",
        line_no.alias("line_no"),
        "line_text",
        "fetched_at",
        extract_series_id("file_name").alias("series_id"),
    )


def extract_file_name(uri: str) -> Column:
    """Extract and percent-decode the last segment of a file URI."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def extract_series_id(file_name: str) -> Column:
    """Extract the accession prefix from a series file name."""
    return F.regexp_extract(file_name, r"^[^-_.]*", 0)


def to_utc_timestamp_ntz(timestamp_col: str) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), timestamp_col)


def decode_files(files_df: DataFrame) -> DataFrame:
    """Decode each file's file_bytes or file_uri into rows of file_name, line_no and line_text.

    Invalid UTF-8 is replaced with U+FFFD, and lines end at LF, CRLF or CR. A corrupt gzip file produces a single
    row with a null line_no; use ``filter_readable_lines`` and ``get_corrupt_files`` to separate the two cases.
    """
    schema = "file_name string, line_no bigint, line_text string"
    uri = (
        F.col("file_uri")
        if "file_uri" in files_df.columns
        else F.lit(None).cast("string").alias("file_uri")
    )
    return files_df.select("file_name", "file_bytes", uri).mapInArrow(
        _decode_batches, schema
    )


def filter_readable_lines(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("line_no").isNotNull())


def get_corrupt_files(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("line_no").isNull()).select("file_name")


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield decoded lines in batches of bounded size, regardless of file size."""
    line_blocks, n_chars = [], 0
    for batch in batches:
        for file_name, content, uri in zip(
            batch["file_name"].to_pylist(),
            batch["file_bytes"],
            batch["file_uri"].to_pylist(),
        ):
            open_file = functools.partial(_open, content, uri)
            chunks = (
                _try_decompress_gzip(open_file)
                if file_name.endswith(GZIP_SUFFIX)
                else _read_chunks(open_file)
            )
            for first_line_no, text in (
                [(None, "")] if chunks is None else _iter_line_blocks(chunks)
            ):
                line_blocks.append((file_name, first_line_no, text))
                n_chars += len(text) + len(file_name) * (text.count("\n") + 1)
                if n_chars >= _CHARACTERS_PER_BATCH:
                    yield _split_lines(line_blocks)
                    line_blocks, n_chars = [], 0
    if line_blocks:
        yield _split_lines(line_blocks)


def _split_lines(line_blocks: list[tuple[str, int | None, str]]) -> pa.RecordBatch:
    file_names, first_line_nos, texts = zip(*line_blocks)
    lines = pc.split_pattern(pa.array(texts), "\n")
    block_indices = lines.value_parent_indices().to_numpy()
    line_offsets = (
        np.arange(len(block_indices)) - lines.offsets.to_numpy()[block_indices]
    )
    line_nos = pc.add(
        pa.array(first_line_nos, pa.int64()).take(block_indices), line_offsets
    )
    columns = [pa.array(file_names).take(block_indices), line_nos, lines.flatten()]
    return pa.record_batch(columns, ["file_name", "line_no", "line_text"])


def _iter_line_blocks(chunks: Iterable[bytes]) -> Iterator[tuple[int, str]]:
    """Yield (first line number, text) pairs, where the text holds complete lines joined by LF."""
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder("utf-8")("replace"), translate=True
    )
    line_no, partial_line = 1, []
    for chunk in chunks:
        complete_lines, line_feed, remainder = decoder.decode(chunk).rpartition("\n")
        if line_feed:
            yield line_no, "".join([*partial_line, complete_lines])
            line_no = line_no + complete_lines.count("\n") + 1
            partial_line = []
        partial_line.append(remainder)
    if last_line := "".join([*partial_line, decoder.decode(b"", final=True)]):
        yield line_no, last_line.removesuffix("\n")


def _open(content: pa.Scalar, uri: str | None) -> pa.NativeFile:
    if uri is None:
        return pa.BufferReader(content.as_buffer() or b"")
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_stream(path, compression=None, buffer_size=1024 * 1024)


def _read_chunks(open_file: Callable[[], pa.NativeFile]) -> Iterator[bytes]:
    with open_file() as stream:
        yield from iter(functools.partial(stream.read, _COMPRESSED_BYTES_PER_STEP), b"")


def _try_decompress_gzip(
    open_file: Callable[[], pa.NativeFile],
) -> Iterable[bytes] | None:
    """Return the decompressed chunks of a gzip file, or None if any part of it is corrupt."""
    buffered_chunks, n_bytes = [], 0
    try:
        for chunk in _decompress_gzip(_read_chunks(open_file)):
            n_bytes += len(chunk)
            buffered_chunks += [chunk] if n_bytes <= _MOST_HELD_BYTES else []
    except zlib.error:
        return None
    return (
        buffered_chunks
        if n_bytes <= _MOST_HELD_BYTES
        else _decompress_gzip(_read_chunks(open_file))
    )


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream, raising ``zlib.error`` unless it contains only complete gzip members with valid checksums.

    This is stricter than the gzip module, which accepts empty input and padding after a member.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(_GZIP_WBITS) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise zlib.error("The file ends within a member")
