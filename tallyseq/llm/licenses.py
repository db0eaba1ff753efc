"""Detect licence texts and notices in documents using patience alignment against templates."""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.llm.alignment import patience_alignment
from tallyseq.llm.arrays import segment_indices
from tallyseq.llm.corpus import column_array, document_texts, map_chunks
from tallyseq.llm.license_templates import TEMPLATES
from tallyseq.llm.words import split_terms, term_lists

_MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("coverage", pa.float64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_MATCHES_SCHEMA = "doc_id long, matches array<struct<license: string, coverage: double, start: long, end: long>>"
_MIN_SLACK_WORDS = 3


class _Template(NamedTuple):
    """A template encoded as word ids. A match aligns all ``required`` positions and at least one of ``seeds``."""

    license: str
    words: list[int]
    required: set[int]
    seeds: list[int]
    n_needed: int


class _Match(NamedTuple):
    merit: int
    license: str
    coverage: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find text spans that align with at least ``min_coverage`` of a template's words, including all bracketed words.

    Matching ignores case, punctuation and layout, and allows insertions or deletions to shift words by a quarter of the
    template length. When matches overlap, the highest-scoring one is kept. Null, empty and unlicensed texts have no
    matches. Each row is scanned independently, regardless of its id.

    Returns per row: doc_id, license and coverage (of the best match; null and 0 if there is none), licenses (sorted
    and distinct) and matches (license, coverage, and start and end word offsets; best match first).
    """
    vocabulary, compiled_templates = _compile_templates(templates, min_coverage)

    def scan_chunk(chunk: pa.Table) -> pa.Table:
        terms = split_terms(column_array(chunk, "text"))
        word_ids = (
            pc.index_in(terms.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[terms.codes]
        )
        positions = np.flatnonzero(word_ids >= 0)
        known_ids = word_ids[positions]
        matches = [[] for _ in range(len(chunk))]
        seen = np.bincount(known_ids, minlength=len(vocabulary)) > 0
        for template in compiled_templates:
            if seen[template.words].sum() >= template.n_needed:
                for row, match in _align(
                    template,
                    word_ids,
                    terms.offsets,
                    positions[np.isin(known_ids, template.words)],
                ):
                    matches[row].append(match)
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "matches": pa.array(
                    map(_resolve_overlaps, matches), pa.list_(_MATCH_TYPE)
                ),
            }
        )

    best_match = F.get("matches", 0)
    return map_chunks(
        document_texts(docs), scan_chunk, _MATCHES_SCHEMA, share=0.5
    ).select(
        "doc_id",
        best_match["license"].alias("license"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def _compile_templates(
    templates: Sequence[tuple[str, str]], min_coverage: float
) -> tuple[pa.Array, list[_Template]]:
    word_to_id: dict[str, int] = {}
    compiled_templates = []
    for license, template_text in templates:
        parts = term_lists(pa.array(re.split(r"[\[\]]", template_text))).to_pylist()
        tagged_words = [
            (word, bool(part_idx % 2))
            for part_idx, part in enumerate(parts)
            for word in part
        ]
        if not tagged_words:
            raise ValueError(f"A template of {license} has no words")
        n_needed = max(math.ceil(round(min_coverage * len(tagged_words), 9)), 1)
        # Prefer long words as seeds because they are rare. A match contains every required word and, if it may omit
        # k words, at least one of any k + 1.
        by_length = sorted(
            range(len(tagged_words)), key=lambda pos: -len(tagged_words[pos][0])
        )
        required = [pos for pos in by_length if tagged_words[pos][1]]
        seeds = required[:1] or by_length[: len(tagged_words) - n_needed + 1]
        word_ids = [
            word_to_id.setdefault(word, len(word_to_id)) for word, _ in tagged_words
        ]
        compiled_templates.append(
            _Template(license, word_ids, set(required), seeds, n_needed)
        )
    return pa.array(word_to_id, pa.string()), compiled_templates


def _align(
    template: _Template,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
) -> Iterator[tuple[int, _Match]]:
    """Align around each seed hit with enough template words nearby. ``positions`` locates all template words."""
    size = len(template.words)
    candidate_ids = word_ids[positions]
    slack = max(size // 4, _MIN_SLACK_WORDS)
    hits = [positions[candidate_ids == template.words[seed]] for seed in template.seeds]
    origins = np.concatenate(
        [seed_hits - seed for seed_hits, seed in zip(hits, template.seeds)]
    )
    rows = segment_indices(offsets, np.concatenate(hits))
    starts = np.maximum(origins - slack, offsets[rows])
    ends = np.minimum(origins + size + slack, offsets[rows + 1])
    has_enough_words = (
        np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
        >= template.n_needed
    )

    candidate_spans = np.unique(
        np.column_stack([rows, origins, starts, ends])[has_enough_words], axis=0
    )
    for row, origin, start, end in candidate_spans.tolist():
        # Also try the unpadded span, because an adjacent notice in the padding can make the alignment ambiguous.
        for span_start, span_end in {
            (start, end),
            (max(origin, start), min(origin + size, end)),
        }:
            pairs = patience_alignment(
                word_ids[span_start:span_end].tolist(), template.words
            )
            if len(pairs) >= template.n_needed and template.required <= {
                pos for _, pos in pairs
            }:
                match_start = span_start + pairs[0][0] - int(offsets[row])
                length = pairs[-1][0] - pairs[0][0] + 1
                score = len(pairs) - (size - len(pairs)) - (length - len(pairs))
                if score > 0:
                    yield row, _Match(
                        score,
                        template.license,
                        len(pairs) / size,
                        match_start,
                        match_start + length,
                    )


def _resolve_overlaps(matches: list[_Match]) -> list[tuple]:
    """Greedily select non-overlapping matches by score (aligned words minus missing and extra words)."""
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda match: (-match.merit, match.license, match.start, match.end)
    ):
        if covered_positions.isdisjoint(span := range(match.start, match.end)):
            covered_positions.update(span)
            selected.append(match[1:])
    return selected
