"""Streaming warehouse updates that handle late and out-of-order deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyseq.operators import signatures, staging
from tallyseq.operators.genes import filter_qc_passed
from tallyseq.plans.warehouse import STAGING, merge_staging, utc_now, write_signatures
from tallyseq.sources import schemas
from tallyseq.sources.schemas import conform_to_schema
from tallyseq.sources.store import BUCKET_COLUMN, TableStore
from tallyseq.streaming.sink import sum_by_keys, write_stream_to_store

BUCKET_TOTALS_TABLE = "staging_bucket_totals"


def maintain_staging(
    loads_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert deliveries into the staging table. A row replaces the existing one only if it takes precedence."""
    return write_stream_to_store(
        conform_to_schema(loads_df, schemas.DELIVERED_SCHEMA, "the delivered rows"),
        folder,
        _merge,
        trigger_interval,
    )


def maintain_signatures(
    loads_df: DataFrame,
    metadata_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the staging table and commit a complete signature table with it after every batch.

    Per-gene partial sums are stored for each staging bucket. A batch recomputes them only for the buckets it
    rewrites. This avoids rescanning the other buckets, and avoids subtracting corrected values, which would
    accumulate floating-point error. If the labels changed or a batch job staged rows while the query was stopped,
    the next batch recomputes all sums.
    """
    side_lookup = signatures.sample_sides(
        conform_to_schema(metadata_df, schemas.CONDITIONS_SCHEMA, "the sample metadata")
    )
    labels_digest = side_lookup.frame.agg(
        F.zeroifnull(F.bit_xor(F.xxhash64(*side_lookup.frame.columns)))
    ).first()[0]

    def get_input_version(store: TableStore) -> list[int]:
        return [labels_digest, store.notes.get("staging_runs", 0)]

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        totals_were_current = store.notes.get("totals_basis") == get_input_version(
            store
        )
        rewritten_buckets = _merge(store, batch_df)
        stale_buckets = rewritten_buckets if totals_were_current else None
        totals_df = signatures.side_totals(
            filter_qc_passed(store.read_buckets(STAGING, stale_buckets)),
            side_lookup,
            BUCKET_COLUMN,
        )
        store.replace_buckets(
            BUCKET_TOTALS_TABLE,
            totals_df.hint("rebalance", BUCKET_COLUMN),
            stale_buckets,
        )
        store.notes["totals_basis"] = get_input_version(store)
        gene_totals_df = sum_by_keys(store.read(BUCKET_TOTALS_TABLE), ["gene_id"])
        write_signatures(
            store,
            signatures.expressed_genes(signatures.side_means(gene_totals_df)),
            utc_now(),
        )

    return write_stream_to_store(
        conform_to_schema(loads_df, schemas.DELIVERED_SCHEMA, "the delivered rows"),
        folder,
        process_batch,
        trigger_interval,
    )


def _merge(store: TableStore, batch_df: DataFrame) -> list[int] | None:
    return merge_staging(store, batch_df, utc_now(), staging.PRECEDENCE_COLUMNS)
