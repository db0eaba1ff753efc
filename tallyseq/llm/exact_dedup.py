"""Exact deduplication of a corpus that grows by appending immutable snapshots.

A snapshot is an immutable table of documents plus an index: text digests in sorted buckets, with one binary fuse
filter per bucket. An incoming batch is prefiltered with the fuse filters, so only the few positives are joined to
the buckets. Duplicates within the batch are detected separately. A digest match only identifies a candidate;
equality is confirmed byte for byte. Only the texts of candidate digests are compared.
"""

import functools
import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyseq.llm.corpus import filter_and_deduplicate, row_hash
from tallyseq.llm.fuse_filter import FuseFilter, build_filter
from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.settings import get_max_group_rows
from tallyseq.sources.filesystem import FileSystem
from tallyseq.sources.scratch import checkpoint_with_count, materialize, scratch_folder

Digest = Callable[[Column], Column]

_BUCKET_SCHEMA = "digest string, n_rows long"
_FILTER_SCHEMA = "bucket long, seed long, segment_length long, fingerprints binary"
_SUMMARY_FILE = "snapshot.json"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents whose index is stored in ``folder``."""

    documents: DataFrame
    folder: str
    n_buckets: int

    @classmethod
    def seal(
        cls, documents: DataFrame, folder: str, digest: Digest = sha256
    ) -> "Snapshot":
        """Create a snapshot by writing an index of ``documents`` to a new folder."""
        return _write_snapshot(documents, _with_digest(documents, digest), folder)

    @classmethod
    def open(cls, documents: DataFrame, folder: str) -> "Snapshot":
        """Load an existing snapshot. ``documents`` must be the data it was created from."""
        summary = FileSystem(documents.sparkSession, folder).read_text(
            f"{folder}/{_SUMMARY_FILE}"
        )
        return cls(documents, folder, **json.loads(summary))

    def buckets(self) -> DataFrame:
        return self.documents.sparkSession.read.schema(_BUCKET_SCHEMA).parquet(
            f"{self.folder}/buckets"
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Prefilter distinct ``digests`` with the fuse filters (no false negatives, 1/256 false positive rate)."""

        def probe_filter(queries: pa.Table, bucket_filter: pa.Table) -> pa.Table:
            for row in bucket_filter.to_pylist():
                fuse = FuseFilter(
                    row["seed"],
                    row["segment_length"],
                    np.frombuffer(row["fingerprints"], np.uint8),
                )
                return queries.select(["digest"]).filter(
                    fuse.contains(queries["key"].to_numpy().view(np.uint64))
                )
            return queries.select(["digest"])[:0]

        filters = self.documents.sparkSession.read.schema(_FILTER_SCHEMA).parquet(
            f"{self.folder}/filters"
        )
        queries = _with_bucket(digests.select("digest"), self.n_buckets)
        return (
            queries.groupBy("bucket")
            .cogroup(filters.groupBy("bucket"))
            .applyInArrow(probe_filter, "digest string")
        )

    def known(self, digests: DataFrame) -> DataFrame:
        """Filter distinct ``digests`` to those present in the snapshot."""
        return attach(
            self.buckets(), self.screen(digests), ["digest"], "left_semi"
        ).select("digest")


def find_new_documents(
    batch: DataFrame, snapshots: Sequence[Snapshot], digest: Digest = sha256
) -> DataFrame:
    """Return the full rows of ``batch`` whose text is not in any snapshot, keeping the largest doc_id per text."""
    hashed_docs = _with_digest(batch, digest)
    digests = materialize(hashed_docs.drop("text"))
    counts = digests.groupBy("digest").agg(F.count("*").alias("n_rows"))
    candidates = [
        counts.filter("n_rows > 1").select("digest"),
        *(snapshot.known(counts) for snapshot in snapshots),
    ]
    existing = (
        _with_digest(snapshot.documents, digest).withColumn("stored", F.lit(True))
        for snapshot in snapshots
    )
    all_docs = _union([hashed_docs.withColumn("stored", F.lit(False)), *existing])
    groups = _with_duplicate_groups(
        hashed_docs,
        digests,
        all_docs,
        _union(candidates),
        F.bool_or("stored").alias("stored"),
    )
    return filter_and_deduplicate(
        batch,
        groups.withColumn("kept", F.col("kept") & ~F.col("stored").eqNullSafe(True)),
    )


def find_copies(
    docs: DataFrame, n_batches: int = 2, digest: Digest = sha256
) -> DataFrame:
    """Group identical texts by splitting ``docs`` into ``n_batches`` snapshots, each checked against the earlier ones.

    Null text is treated as empty. Each group keeps its largest doc_id, with nulls ordered first. Duplicate rows all
    count towards the group size, and every row with the retained id is marked as kept.

    Returns one row per input row: doc_id, keep_id, group_size, kept, digest and row_hash.
    """
    spark = docs.sparkSession
    hashed_docs = _with_digest(docs, digest)
    digests = materialize(hashed_docs.drop("text"))
    snapshots = []
    candidates = []
    for batch_id in range(n_batches):
        in_batch = (
            F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(n_batches))
            == batch_id
        )
        snapshot = _write_snapshot(
            docs.filter(in_batch),
            digests.filter(in_batch),
            scratch_folder(spark, "snapshot"),
        )
        candidates += [snapshot.buckets().filter("n_rows > 1").select("digest")]
        candidates += [previous.known(snapshot.buckets()) for previous in snapshots]
        snapshots.append(snapshot)
    groups = _with_duplicate_groups(
        hashed_docs, digests, hashed_docs, _union(candidates)
    )
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "digest", "row_hash"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest doc_id. See ``find_copies``."""
    return filter_and_deduplicate(docs, find_copies(docs))


def _with_digest(docs: DataFrame, digest: Digest) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id").cast("long"),
        row_hash(),
        digest(text).alias("digest"),
        text.alias("text"),
    )


def _with_bucket(digests: DataFrame, n_buckets: int) -> DataFrame:
    return digests.withColumn("key", F.xxhash64("digest")).withColumn(
        "bucket", F.pmod("key", F.lit(n_buckets))
    )


def _write_snapshot(documents: DataFrame, digests: DataFrame, folder: str) -> Snapshot:
    def build_bucket_filter(bucket: pa.Table) -> pa.Table:
        fuse = build_filter(bucket["key"].to_numpy().view(np.uint64))
        return pa.Table.from_pylist(
            [
                {
                    "bucket": bucket["bucket"][0].as_py(),
                    **fuse._asdict(),
                    "fingerprints": fuse.fingerprints.tobytes(),
                }
            ]
        )

    spark = documents.sparkSession
    counts, n_digests = checkpoint_with_count(
        digests.groupBy("digest").agg(F.count("*").alias("n_rows"))
    )
    n_buckets = max(
        math.ceil(n_digests / get_max_group_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    entries = _with_bucket(counts, n_buckets).repartition(n_buckets, "bucket")
    entries.sortWithinPartitions("bucket", "digest").select(
        "digest", "n_rows"
    ).write.parquet(f"{folder}/buckets")
    entries.select("bucket", "key").groupBy("bucket").applyInArrow(
        build_bucket_filter, _FILTER_SCHEMA
    ).write.parquet(f"{folder}/filters")
    FileSystem(spark, folder).publish_text(
        f"{folder}/{_SUMMARY_FILE}", json.dumps({"n_buckets": n_buckets})
    )
    return Snapshot(documents, folder, n_buckets)


def _with_duplicate_groups(
    hashed_docs: DataFrame,
    digests: DataFrame,
    all_docs: DataFrame,
    candidates: DataFrame,
    *extra_aggs: Column,
) -> DataFrame:
    """Assign ``hashed_docs`` to duplicate groups in ``all_docs``. ``digests`` is their materialized copy without text."""
    candidate_docs = attach(all_docs, candidates.distinct(), ["digest"], "left_semi")
    groups = candidate_docs.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), *extra_aggs
    )
    # On a hash collision, keep the text bytes in the witness column to tell the groups apart.
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = groups.withColumn("witness", F.when(has_collision, F.col("text"))).drop(
        "text"
    )
    lookup = Lookup(groups, ["digest"], n_witnesses=F.count("witness"))
    if lookup.measured["n_witnesses"]:
        joined = lookup.attach(hashed_docs, "left").filter(
            "witness IS NULL OR witness = text"
        )
    else:
        joined = lookup.attach(digests, "left")
    joined = joined.withColumns(
        {
            "keep_id": F.coalesce("keep_id", "doc_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )
    return joined.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)
