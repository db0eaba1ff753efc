"""Pure-Python reference implementation for decoding a data folder's download cache."""

import gzip
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from tallyseq.sources import schemas
from tests.support import make_arrow_table


def read_file_content(file: dict) -> bytes | None:
    if not file["file_name"].endswith(".gz"):
        return file["file_bytes"]
    try:
        return gzip.decompress(file["file_bytes"]) if file["file_bytes"] else None
    except (OSError, EOFError, zlib.error):
        return None


def read_cached_files(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/archive_files.parquet").to_pylist()


def reference_decode_lines(folder: str) -> pa.Table:
    rows = []
    for file in read_cached_files(folder):
        lines = re.split(
            "\r\n|\r|\n", (read_file_content(file) or b"").decode(errors="replace")
        )
        numbered_lines = enumerate(lines if lines[-1] else lines[:-1], start=1)
        rows += [
            file | {"line_no": line_no, "line_text": text}
            for line_no, text in numbered_lines
        ]
    return make_arrow_table(rows, schemas.INPUT_SCHEMAS["series_lines"])
