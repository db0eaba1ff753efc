"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for scoring text fluency.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. N-grams are not pruned.

Counting runs from the highest order down, with one shuffle per order. N-grams are partitioned by their full hash rather
than by context, so frequent words do not cause skew. Each shard writes its n-grams and sends its partial suffix
continuation counts and context totals to the next lower order.
"""

import dataclasses
import json
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyseq.llm.arrays import (
    combine,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    run_offsets,
)
from tallyseq.llm.corpus import (
    ROW_OVERHEAD_BYTES,
    chunk_bytes,
    column_array,
    document_texts,
    map_chunks,
)
from tallyseq.llm.exchange import PACKET_SCHEMA, Exchange, Field
from tallyseq.llm.hash_arrays import COUNT, HashArrays, with_lookups
from tallyseq.llm.words import hash_strings, split_words
from tallyseq.sources.filesystem import FileSystem
from tallyseq.sources.scratch import freeing_shuffles

# Words never contain whitespace, so the end token cannot collide with a word.
_END_TOKEN = "\n"
_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = 0, 1, 2
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Below the highest order, each row holds the n-gram's continuation count followed by its context statistics: the total
# count of its successors and the number of successors with a count of 1, 2 and 3+.
_ROW_WIDTH = 5
_SUMMARY_FILE = "model.json"
_SHARD_FILES = "*/*.arrow"


@dataclass(frozen=True)
class LanguageModel:
    """A model stored as ``n_files`` shards in ``folder``, trained on ``n_tokens`` tokens (``n_types`` distinct)."""

    folder: str
    order: int
    n_shards: int
    n_tokens: int = 0
    n_types: int = 0
    discounts: tuple = ()
    empty_context: tuple = ()
    n_files: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        return cls(
            **json.loads(
                FileSystem(spark, folder).read_text(f"{folder}/{_SUMMARY_FILE}")
            )
            | {"folder": folder}
        )

    def vocabulary(self) -> HashArrays:
        """Return the token hash -> (id, count) table. It grows more slowly than the corpus, so it has fewer shards."""
        return HashArrays(
            f"{self.folder}/vocabulary", math.ceil(self.n_shards / 4), 2, stored_bits=64
        )

    def ngrams(self, n: int) -> HashArrays:
        return HashArrays(
            f"{self.folder}/order-{n}",
            self.n_shards,
            1 if n == self.order else _ROW_WIDTH,
        )


def train(docs: DataFrame, folder: str, order: int = 3) -> LanguageModel:
    """Train a model on ``docs`` and write it to ``folder``, a new absolute path or URI shared by all executors.

    A null or empty text counts as one end token. Rows are not deduplicated. With empty input, every token is unknown.
    """
    spark = docs.sparkSession
    texts = document_texts(docs).select("text")
    fs = FileSystem(docs.sparkSession, folder)
    if order < 1 or fs.names(folder):
        raise ValueError("A model needs an order of at least 1 and an empty folder")
    n_bytes = (
        texts.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_shards = max(
        math.ceil(n_bytes / chunk_bytes(spark)), spark.sparkContext.defaultParallelism
    )
    model = LanguageModel(folder, order, n_shards)

    n_tokens, n_types, max_id = _count_vocabulary(texts, model.vocabulary())
    stats = _count_ngrams(
        texts, model, id_bytes=max(math.ceil(max_id.bit_length() / 8), 1)
    )
    if stats[-1][0] != n_tokens:
        raise OSError(
            f"Only {stats[-1][0]} of {n_tokens} n-grams were read back: do all executors share {folder}?"
        )
    total, n_singletons, n_doubletons, *higher_bins = stats[0]
    model = dataclasses.replace(
        model,
        n_tokens=n_tokens,
        n_types=n_types,
        discounts=tuple(estimate_discounts(*order_stats[1:5]) for order_stats in stats),
        empty_context=(total, n_singletons, n_doubletons, sum(higher_bins)),
        n_files=fs.count(f"{folder}/{_SHARD_FILES}"),
    )
    fs.publish_text(f"{folder}/{_SUMMARY_FILE}", json.dumps(dataclasses.asdict(model)))
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text, treating a null or empty text as one end token. Raise if a model shard is missing.

    Returns per row: doc_id, n_tokens, n_known (tokens seen in training), score (the log10 probability of the text),
    perplexity, and base_score (the log10 probability under a unigram baseline with add-one smoothing).
    """
    n_files = FileSystem(docs.sparkSession, model.folder).count(
        f"{model.folder}/{_SHARD_FILES}"
    )
    if n_files != model.n_files:
        raise FileNotFoundError(
            f"{model.folder} has {n_files} of the model's {model.n_files} shards"
        )
    vocabulary = model.vocabulary()

    def build_lookup_keys(chunk: pa.Table) -> tuple[_Tokens, list[np.ndarray]]:
        tokens = _read_tokens(chunk, vocabulary, model.order)
        return tokens, _ngram_hashes(tokens, model.order)

    def score_chunk(
        chunk: pa.Table, tokens: _Tokens, rows: list[np.ndarray]
    ) -> pa.Table:
        _, counts, stream, positions, offsets = tokens
        counts = counts.take(stream.take(positions))
        rows = [rows[0].take(stream, axis=0), *rows[1:]]
        scores = np.add.reduceat(
            np.log10(_interpolate_probabilities(model, rows, positions)), offsets[:-1]
        )
        baseline_log_probs = np.log10(
            (counts + 1) / (model.n_tokens + model.n_types + 1)
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(counts > 0, offsets),
                "score": scores,
                "perplexity": 10 ** (-scores / np.diff(offsets)),
                "base_score": np.add.reduceat(baseline_log_probs, offsets[:-1]),
            }
        )

    schema = "doc_id long, n_tokens long, n_known long, score double, perplexity double, base_score double"
    return with_lookups(
        document_texts(docs),
        [model.ngrams(n + 1) for n in range(model.order)],
        build_lookup_keys,
        score_chunk,
        schema,
    )


def estimate_discounts(*histogram: int) -> list[float]:
    """Estimate the discounts for one order from the number of n-grams with a count of 1, 2, 3 and 4."""
    if not all(histogram):
        return _FALLBACK_DISCOUNTS
    scale = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = [
        count - (count + 1) * scale * histogram[count] / histogram[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _interpolate_probabilities(
    model: LanguageModel, rows: list[np.ndarray], positions: np.ndarray
) -> np.ndarray:
    """Interpolate across orders, starting from the uniform distribution. ``rows[n]`` holds the (n + 1)-gram rows."""
    probs = np.full(len(positions), 1 / (model.n_types + 1))
    for n, discounts in enumerate(model.discounts):
        contexts = (
            rows[n - 1].take(positions - 1, axis=0)[:, 1:]
            if n
            else np.array([model.empty_context])
        )
        counts = rows[n][positions, 0]
        totals = contexts[:, 0]
        discounted_counts = counts - np.array([0, *discounts]).take(counts, mode="clip")
        backoff_mass = sum(
            contexts[:, count + 1] * discount
            for count, discount in enumerate(discounts)
        )
        probs = np.where(
            totals > 0,
            (discounted_counts + backoff_mass * probs) / np.maximum(totals, 1),
            probs,
        )
    return probs


def _tokenize(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's distinct token hashes, its tokens as indices into those hashes, and the text offsets."""
    words = split_words(pc.ascii_lower(column_array(chunk, "text")))
    hashes = hash_strings(pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])]))
    return (
        hashes,
        np.insert(words.codes, words.offsets[1:], len(hashes) - 1),
        lengths_to_offsets(np.diff(words.offsets) + 1),
    )


class _Tokens(NamedTuple):
    """A tokenized chunk. ``stream`` includes start tokens and indexes the distinct tokens' ``ids`` and ``counts``.

    ``predicted`` holds the stream positions of all non-start tokens, and ``offsets`` marks the text boundaries in it.
    """

    ids: np.ndarray
    counts: np.ndarray
    stream: np.ndarray
    predicted: np.ndarray
    offsets: np.ndarray


def _read_tokens(chunk: pa.Table, vocabulary: HashArrays, order: int) -> _Tokens:
    hashes, codes, offsets = _tokenize(chunk)
    ids, counts = np.vstack([vocabulary.find(hashes), [_START_ID, 0]]).T
    positions = concat_ranges(
        offsets[:-1] + (order - 1) * np.arange(1, len(offsets)), np.diff(offsets)
    )
    stream = np.full(positions[-1] + 1, len(hashes))
    stream[positions] = codes
    return _Tokens(ids.astype(np.uint64), counts.copy(), stream, positions, offsets)


def _hash_ids(ids: list[np.ndarray]) -> np.ndarray:
    hashes = np.ones(len(ids[0]), np.uint64)
    for id_column in ids:
        hashes = combine(hashes, id_column)
    return hashes


def _ngram_hashes(tokens: _Tokens, order: int) -> list[np.ndarray]:
    """Hash the distinct unigrams and, for each higher order, the n-gram ending at each token."""
    hashes = [_hash_ids([tokens.ids])]
    ids = tokens.ids.take(tokens.stream)
    prefix_hashes = hashes[0].take(tokens.stream)
    while len(hashes) < order:
        hashes.append(prefix_hashes := combine(np.roll(prefix_hashes, 1), ids))
    return hashes


def _sum_by_hash(
    hashes: np.ndarray, columns: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group by hash and return a representative row index and the column sums for each group, sorted by hash."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    # Downcast the columns so they fit in the CPU cache and are faster to reorder.
    downcast = (values.astype(np.min_scalar_type(values.max())) for values in columns)
    return order[offsets[:-1]], [
        segment_sums(values.take(order), offsets).view(np.uint64) for values in downcast
    ]


def _count_vocabulary(texts: DataFrame, vocabulary: HashArrays) -> list[int]:
    """Write the vocabulary and return the token count, the distinct token count and the maximum id."""
    exchange = Exchange(texts.sparkSession, vocabulary.n_shards, Field(8), COUNT)

    def count_chunk(chunk: pa.Table) -> pa.Table:
        hashes, codes, _ = _tokenize(chunk)
        return exchange.pack(
            _sender_id(hashes), vocabulary.shard_of(hashes), hashes, np.bincount(codes)
        )

    def write_shard(packets: pa.Table) -> pa.Table:
        shard, (hashes, counts) = packets["route"][0].as_py(), exchange.unpack(packets)
        unique_idx, (counts,) = _sum_by_hash(hashes, [counts])
        # Assign small ids to frequent words so the shuffled n-grams compress well.
        ranks = np.argsort(np.argsort(~counts, kind="stable"))
        ids = (_FIRST_WORD_ID + ranks * vocabulary.n_shards + shard).astype(np.uint64)
        vocabulary.write(shard, hashes[unique_idx], [ids, counts])
        return pa.table(
            {
                "n_tokens": [int(counts.sum())],
                "n_types": [len(ids)],
                "last_id": [int(ids.max())],
            }
        )

    shards = exchange.deliver(map_chunks(texts, count_chunk, PACKET_SCHEMA))
    shard_stats = shards.applyInArrow(
        write_shard, "n_tokens long, n_types long, last_id long"
    )
    return [
        value or 0
        for value in shard_stats.agg(
            F.sum("n_tokens"), F.sum("n_types"), F.max("last_id")
        ).first()
    ]


def _count_ngrams(
    texts: DataFrame, model: LanguageModel, id_bytes: int
) -> list[list[int]]:
    """Write the n-gram tables. Return each order's total count and its count-of-counts for 1, 2, 3, 4 and 5+."""
    spark = texts.sparkSession
    order = model.order
    vocabulary = model.vocabulary()
    tables = {n: model.ngrams(n) for n in range(1, order + 1)}
    id_fields = [Field(id_bytes, ascending=not position) for position in range(order)]
    exchanges = {
        n: Exchange(spark, model.n_shards, *id_fields[:n], *[COUNT] * table.n_columns)
        for n, table in tables.items()
    }

    def pack_counts(
        ids: list[np.ndarray], columns: list[np.ndarray], first_column: int
    ) -> pa.Table:
        """Pre-aggregate ``columns`` by n-gram and pack the sums by shard, starting at ``first_column`` of each row."""
        hashes, table = _hash_ids(ids), tables[len(ids)]
        unique_idx, sums = _sum_by_hash(hashes, columns)
        sort_idx = np.argsort(ids[0][unique_idx])
        row = [np.zeros(len(unique_idx), np.uint8)] * table.n_columns
        row[first_column : first_column + len(sums)] = [
            values[sort_idx] for values in sums
        ]
        unique_idx = unique_idx[sort_idx]
        shards = table.shard_of(hashes[unique_idx])
        return exchanges[len(ids)].pack(
            _sender_id(hashes),
            shards,
            *(id_column[unique_idx] for id_column in ids),
            *row,
        )

    def count_chunk(chunk: pa.Table) -> pa.Table:
        ids, _, stream, positions, _ = _read_tokens(chunk, vocabulary, order)
        ids = ids.take(stream)
        return pack_counts(
            [ids[positions - lag] for lag in reversed(range(order))],
            [np.ones(len(positions), bool)],
            0,
        )

    def make_shard_writer(n: int):
        def write_shard(packets: pa.Table) -> pa.Table:
            shard, fields = packets["route"][0].as_py(), exchanges[n].unpack(packets)
            hashes = _hash_ids(fields[:n])
            unique_idx, row = _sum_by_hash(hashes, fields[n:])
            ids = [id_column[unique_idx] for id_column in fields[:n]]
            counts = row[0]
            del fields
            tables[n].write(shard, hashes[unique_idx], row)
            if n == 1:
                return packets[:0]
            suffix_packets = pack_counts(ids[1:], [counts > 0], 0)
            context_packets = pack_counts(
                ids[:-1], [counts, counts == 1, counts == 2, counts > 2], 1
            )
            return pa.concat_tables([suffix_packets, context_packets])

        return write_shard

    packets = map_chunks(texts, count_chunk, PACKET_SCHEMA)
    for n in range(order, 0, -1):
        packets = (
            exchanges[n]
            .deliver(packets)
            .applyInArrow(make_shard_writer(n), PACKET_SCHEMA)
        )
    with freeing_shuffles(spark):
        packets.write.format("noop").mode("append").save()
    return _count_of_counts(spark, list(tables.values()))


def _count_of_counts(spark: SparkSession, tables: list[HashArrays]) -> list[list[int]]:
    def read_shard_counts(batches):
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for n, table in enumerate(tables):
                rows, frequencies = table.distinct_rows(shard)
                yield pa.record_batch(
                    {
                        "n": np.full(len(frequencies), n),
                        "count": rows[:, 0],
                        "uses": frequencies,
                    }
                )

    counts = spark.range(tables[0].n_shards).mapInArrow(
        read_shard_counts, "n long, count long, uses long"
    )
    totals = counts.groupBy("n", F.least("count", F.lit(5))).agg(
        F.sum("uses"), F.sum(F.col("uses") * F.col("count"))
    )
    stats = [[0] * 6 for _ in tables]
    for n, count, frequency, total in totals.collect():
        stats[n][0] += total
        stats[n][count] += frequency if count else 0
    return stats


def _sender_id(hashes: np.ndarray) -> int:
    """Derive a well-distributed sender id from a task's data, so it is deterministic across retries."""
    return int(hashes.sum() >> 1)
