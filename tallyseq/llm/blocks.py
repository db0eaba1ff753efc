"""A corpus materialised as immutable numbered blocks, for multi-pass operators.

Each position in the corpus has a single integer address, so lookups for a word or byte and their results can be
shuffled without ids or texts. Each block is a compressed Arrow file in the shared directory, listed in a
checkpointed manifest table, so every pass and every task retry reads the same bytes at the same address.
Results are shuffled to the manifest, which avoids shuffling the texts. Blocks are stored inline in the manifest
only when Arrow cannot access the shared directory's file system.
"""

import copy
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyseq.llm.corpus import map_chunks
from tallyseq.llm.exchange import Field, group_by_partition_id
from tallyseq.scaling.ordering import checkpoint_with_index
from tallyseq.sources.scratch import scratch_folder

# Number of low address bits that hold the position within a block. The high bits hold the block id.
_POSITION_BITS = 32
ADDRESS = Field(8, ascending=True)

_ENTRY_SCHEMA = pa.schema({"file": pa.string(), "content": pa.binary()})


def pack_addresses(block: int, positions: np.ndarray) -> np.ndarray:
    return positions.astype(np.uint64) + np.uint64(block << _POSITION_BITS)


def unpack_block(addresses: np.ndarray) -> np.ndarray:
    return addresses >> _POSITION_BITS


def unpack_position(addresses: np.ndarray) -> np.ndarray:
    return (addresses & np.uint64(2**_POSITION_BITS - 1)).astype(np.int64)


class Blocks:
    """The rows of ``texts`` stored as ``count`` blocks, one per chunk. Splitting by size avoids key skew.

    Size is measured on the ``text`` column. If given, ``prepare`` transforms each chunk before it is stored.
    """

    def __init__(
        self,
        texts: DataFrame,
        text: str = "text",
        prepare: Callable[[pa.Table], pa.Table] | None = None,
    ):
        folder = _try_create_dir(scratch_folder(texts.sparkSession, "blocks"))

        def write_chunk(chunk: pa.Table) -> pa.Table:
            return _write_block(prepare(chunk) if prepare else chunk, folder)

        entries = map_chunks(texts, write_chunk, "file string, content binary", text)
        self._entries, n_blocks = checkpoint_with_index(entries, "block", first=0)
        self.count = max(n_blocks, 1)

    def split(self, n_parts: int) -> Iterator["Blocks"]:
        """Split the blocks round-robin into at most ``n_parts`` subsets, preserving block ids."""
        for part_index in range(min(n_parts, self.count)):
            part = copy.copy(self)
            part._entries = self._entries.filter(F.col("block") % n_parts == part_index)
            yield part

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func(block_id, rows)`` for every block."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield from func(entry["block"], _read_block(entry)).to_batches()

        return self._entries.mapInArrow(process_batches, schema)

    def meet(
        self,
        results: GroupedData,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``results``, grouped by block id, and call ``func(block_id, rows, block_results)`` per block."""

        def process_cogroup(entries: pa.Table, block_results: pa.Table) -> pa.Table:
            (entry,) = entries.to_pylist()
            return func(entry["block"], _read_block(entry), block_results)

        # Re-alias the columns to avoid an ambiguous self-join, since the results derive from the same table.
        entries = self._entries.select(
            *(F.col(name).alias(name) for name in self._entries.columns)
        )
        return (
            group_by_partition_id(entries, "block", self.count)
            .cogroup(results)
            .applyInArrow(process_cogroup, schema)
        )


def _try_create_dir(folder: str) -> str | None:
    """Create the directory and return its URI, or None if Arrow cannot access its file system."""
    try:
        filesystem, path = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(path)
    except (pa.ArrowException, OSError):
        return None
    return folder


def _write_block(rows: pa.Table, folder: str | None) -> pa.Table:
    """Write a block and return its entry. Each task attempt writes new files; only the successful one's are listed."""
    buffer = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(buffer, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    if folder is None:
        return pa.Table.from_pylist(
            [{"content": buffer.getvalue().to_pybytes()}], _ENTRY_SCHEMA
        )
    file_uri = f"{folder}/{uuid.uuid4().hex}.arrows"
    filesystem, path = fs.FileSystem.from_uri(file_uri)
    with filesystem.open_output_stream(path) as sink:
        sink.write(buffer.getvalue())
    return pa.Table.from_pylist([{"file": file_uri}], _ENTRY_SCHEMA)


def _read_block(entry: dict) -> pa.Table:
    content = entry["content"]
    if content is None:
        filesystem, path = fs.FileSystem.from_uri(entry["file"])
        with filesystem.open_input_file(path) as source:
            content = source.read_buffer()
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
