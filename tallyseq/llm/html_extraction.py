"""Extract the main text of web pages by diffing each against the page with the nearest URL.

Pages with similar paths on the same host use the same template, so lines they share in the same order are
boilerplate such as menus and notices. Diffing alone cannot detect ads and comments that vary between pages, or
handle a host with a single page, so markup is used as well: lines marked as boilerplate are removed, and lines
inside an article are kept even if the neighbour also has them.

A host may use several templates in one directory, so each page is paired twice: among all pages of its host, and
among those with the same first line. The pairing that matches more of the page is used.

Each page is parsed once and its lines are stored in a block. Only outlines (a hash and a length per line) are sorted
and aligned, and only the indices of shared lines are shuffled back. Outlines are sorted globally by URL and split into
equal slices, which avoids skew even if one host has a third of all pages. If a URL was fetched multiple times, only
one version is sorted; the others are then aligned with the same neighbours, whichever partition they are in.
"""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyseq.llm.alignment import longest_common_subsequence
from tallyseq.llm.blocks import Blocks
from tallyseq.llm.corpus import sanitize_text
from tallyseq.llm.exchange import group_by_partition_id
from tallyseq.llm.html_lines import ARTICLE, CLUTTER, MAIN, Line, page_lines
from tallyseq.scaling.lookup import attach
from tallyseq.scaling.ordering import with_row_number
from tallyseq.sources.scratch import freeing_shuffles, materialize

_PAGE_KEY = ["address", "html_hash"]
_OUTLINE_DTYPE = np.dtype([("hash", "<u8"), ("n_chars", "<u4")])
_SHARED_LINES_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "html_hash": pa.int64(),
        "merit": pa.int64(),
        "shared": pa.binary(),
    }
)
_PAIRED_SCHEMA = pa.schema(
    [
        *_SHARED_LINES_SCHEMA,
        ("layout", pa.int64()),
        ("neighbours", pa.list_(pa.binary())),
    ]
)
_URL_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)(\?[^#]*)?"

# Number of URLs to consider on each side of a page in sort order.
_NEIGHBOUR_RADIUS = 2
# If a diff leaves less than this fraction of a page, the neighbour is probably the same article at another URL.
_MIN_REMAINING_FRACTION = 0.2
# A marked region with less than this fraction of the remaining text is treated as a teaser, not the main content.
_MIN_REGION_FRACTION = 0.25


def extract_main_text(pages: DataFrame, slice_size: int = 1024) -> DataFrame:
    """Extract the main text of each page (page_id, url, html), joining the retained blocks in order with newlines.

    Null or empty HTML yields empty text. A page with a null URL, or the only page on its host, has no neighbour and
    is filtered by markup alone. Pages with the same normalized URL, including duplicate rows, are never neighbours of
    each other. Ties between neighbours are broken by URL order. Ids do not affect the text and may be null or repeated.

    Returns one row per input row: page_id, url, text, n_chars and n_shared_lines (lines removed by diffing).
    """
    blocks = Blocks(_with_page_keys(pages), text="html", prepare=_parse_pages)
    outlines = blocks.apply(
        _select_outlines,
        "address long, html_hash long, host string, path string, outline binary",
    )
    shared_lines = _diff_pages(outlines.where("host != ''"), slice_size)
    block_index = blocks.apply(
        _page_block_index, "address long, html_hash long, home long"
    )
    diffs_by_block = group_by_partition_id(
        attach(block_index, shared_lines, _PAGE_KEY), "home", blocks.count
    )
    base_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in pages.select("page_id", "url").dtypes
    )
    return blocks.meet(
        diffs_by_block,
        _extract,
        f"{base_schema}, text string, n_chars long, n_shared_lines long",
    )


def select_main_lines(
    lines: Sequence[Line], shared_indices: set[int]
) -> tuple[list[str], int]:
    """Return the main content lines and the number of lines removed for being shared with the neighbour."""
    remaining = [
        line
        for i, line in enumerate(lines)
        if i not in shared_indices or line.zone == ARTICLE
    ]
    content = [line for line in remaining if line.zone != CLUTTER]
    n_chars = sum(len(line.text) for line in content)
    for zone in (ARTICLE, MAIN):
        region = [line for line in content if line.zone >= zone]
        if sum(len(line.text) for line in region) >= _MIN_REGION_FRACTION * n_chars:
            content = region
            break
    return [line.text for line in content], len(lines) - len(remaining)


def _with_page_keys(pages: DataFrame) -> DataFrame:
    """Add the normalized host and path, a hash of both (``address``) and a hash of the HTML."""
    host, path, query = (
        F.regexp_extract(sanitize_text("url"), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    normalized = pages.select(
        "page_id",
        "url",
        F.lower(host).alias("host"),
        F.concat(F.regexp_replace(path, "/+$", ""), query).alias("path"),
        sanitize_text("html").alias("html"),
    )
    return normalized.withColumns(
        {"address": F.xxhash64("host", "path"), "html_hash": F.xxhash64("html")}
    )


def _parse_pages(chunk: pa.Table) -> pa.Table:
    """Replace each page's HTML with its outline, line zones and line texts. Boilerplate text is not stored."""
    outlines, zones, texts = [], [], []
    for lines in map(page_lines, chunk["html"].to_pylist()):
        outline = [
            (xxhash.xxh64_intdigest(line.text.encode()), len(line.text))
            for line in lines
        ]
        outlines.append(np.array(outline, _OUTLINE_DTYPE).tobytes())
        zones.append(bytes(line.zone for line in lines))
        texts.append(
            "\n".join("" if line.zone == CLUTTER else line.text for line in lines)
        )
    parsed = chunk.drop_columns("html")
    for name, values in {"outline": outlines, "zones": zones, "lines": texts}.items():
        parsed = parsed.append_column(name, pa.array(values))
    return parsed


def _select_outlines(_block: int, pages: pa.Table) -> pa.Table:
    return pages.select([*_PAGE_KEY, "host", "path", "outline"])


def _page_block_index(block: int, pages: pa.Table) -> pa.Table:
    """Return a block's distinct page keys, with the block id in ``home``."""
    keys = pages.group_by(_PAGE_KEY, use_threads=False).aggregate([])
    return keys.append_column("home", pa.array(np.full(len(keys), block)))


def _diff_pages(outlines: DataFrame, slice_size: int) -> DataFrame:
    """Return each page's shared line indices from the higher-scoring of its two pairings."""
    layouts = F.array(
        F.lit(0).cast("long"),
        F.xxhash64(F.substring("outline", 1, _OUTLINE_DTYPE.itemsize)),
    )
    outlines = outlines.withColumn("layout", F.explode(layouts))
    with freeing_shuffles(outlines.sparkSession):
        first_versions = materialize(_first_versions(outlines))
        paired = materialize(_diff_adjacent_urls(first_versions, slice_size))
    refetched = paired.where("neighbours IS NOT NULL").select(
        "address", "layout", "neighbours"
    )
    versions = attach(outlines.drop("host", "path"), refetched, ["address", "layout"])
    diffs = paired.select(_SHARED_LINES_SCHEMA.names).union(
        versions.mapInArrow(_diff_versions, from_arrow_schema(_SHARED_LINES_SCHEMA))
    )
    best_match = F.max(F.struct("merit", "shared"))["shared"]
    return diffs.where("merit != 0").groupBy(*_PAGE_KEY).agg(best_match.alias("shared"))


def _first_versions(outlines: DataFrame) -> DataFrame:
    """Keep the version with the lowest HTML hash per URL and layout, and flag whether other versions exist."""
    return outlines.groupBy("host", "layout", "path", "address").agg(
        F.min("html_hash").alias("html_hash"),
        F.min_by("outline", "html_hash").alias("outline"),
        (F.min("html_hash") != F.max("html_hash")).alias("refetched"),
    )


def _diff_adjacent_urls(first_versions: DataFrame, slice_size: int) -> DataFrame:
    """Diff neighbouring pages in URL order. For pages with other versions, also return the neighbours' outlines."""
    ordered = with_row_number(
        first_versions, [], ["host", "layout", "path"], "position"
    )
    slice_bounds = (
        F.expr(f"greatest(position + {shift}, 0) DIV {slice_size}")
        for shift in (-_NEIGHBOUR_RADIUS, _NEIGHBOUR_RADIUS)
    )
    sliced = ordered.withColumn("slice", F.explode(F.sequence(*slice_bounds)))

    def sort_and_diff(rows: pa.Table) -> pa.Table:
        return _diff_slice(rows.sort_by("position").to_pylist(), slice_size)

    return sliced.groupBy("slice").applyInArrow(
        sort_and_diff, from_arrow_schema(_PAIRED_SCHEMA)
    )


def _diff_slice(pages: list[dict], slice_size: int) -> pa.Table:
    """Find the shared lines of each page in a slice. Overlap rows from adjacent slices serve only as neighbours."""
    diffs = []
    for i, page in enumerate(pages):
        if page["position"] // slice_size == page["slice"]:
            nearby_indices = (
                i + sign * distance
                for distance in range(1, _NEIGHBOUR_RADIUS + 1)
                for sign in (-1, 1)
            )
            nearby_pages = (pages[j] for j in nearby_indices if 0 <= j < len(pages))
            candidates = [
                other
                for other in nearby_pages
                if (other["host"], other["layout"]) == (page["host"], page["layout"])
            ]
            candidates.sort(
                key=lambda other: _common_prefix_lengths(page["path"], other["path"]),
                reverse=True,
            )
            neighbours = [other["outline"] for other in candidates]
            diffs.append(
                _diff_page(page, neighbours)
                | {"neighbours": neighbours if page["refetched"] else None}
            )
    return pa.Table.from_pylist(diffs, _PAIRED_SCHEMA)


def _diff_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_diff_page(page, page["neighbours"]) for page in batch.to_pylist()],
            _SHARED_LINES_SCHEMA,
        )


def _diff_page(page: dict, neighbours: list[bytes]) -> dict:
    score, shared_indices = _find_shared_lines(
        np.frombuffer(page["outline"], _OUTLINE_DTYPE), neighbours
    )
    return page | {"merit": score, "shared": np.array(shared_indices, "<u4").tobytes()}


def _find_shared_lines(
    outline: np.ndarray, neighbours: list[bytes]
) -> tuple[int, list[int]]:
    """Align with the first (nearest) overlapping neighbour that is not a near-duplicate, else the least overlapping.

    Returns a score and the shared line indices. The score is the shared character count, negated for a near-duplicate.
    """
    hashes = outline["hash"].tolist()
    n_chars = int(outline["n_chars"].sum())
    near_duplicates = []
    for neighbour in neighbours:
        shared_indices = [
            i
            for i, _ in longest_common_subsequence(
                hashes, np.frombuffer(neighbour, _OUTLINE_DTYPE)["hash"].tolist()
            )
        ]
        n_shared_chars = int(outline["n_chars"][shared_indices].sum())
        if 0 < n_shared_chars <= (1 - _MIN_REMAINING_FRACTION) * n_chars:
            return n_shared_chars, shared_indices
        if 0 < n_shared_chars < n_chars:
            near_duplicates.append((-n_shared_chars, shared_indices))
    return max(near_duplicates, default=(0, []))


def _common_prefix_lengths(path: str, other_path: str) -> tuple[int, int]:
    """Return the length of two paths' common prefix as (directories, characters)."""
    prefix = os.path.commonprefix([path, other_path])
    return prefix.count("/"), len(prefix)


def _extract(_block: int, pages: pa.Table, diffs: pa.Table) -> pa.Table:
    shared_by_page = {
        (row["address"], row["html_hash"]): row["shared"] for row in diffs.to_pylist()
    }
    texts, shared_counts = [], []
    for page in pages.select([*_PAGE_KEY, "lines", "zones"]).to_pylist():
        shared_indices = np.frombuffer(
            shared_by_page.get((page["address"], page["html_hash"]), b""), "<u4"
        )
        lines = list(map(Line, page["lines"].split("\n"), page["zones"]))
        main_lines, n_removed = select_main_lines(lines, set(shared_indices.tolist()))
        texts.append("\n".join(main_lines))
        shared_counts.append(n_removed)
    new_columns = {
        "text": texts,
        "n_chars": [len(text) for text in texts],
        "n_shared_lines": shared_counts,
    }
    return pa.table({"page_id": pages["page_id"], "url": pages["url"], **new_columns})
