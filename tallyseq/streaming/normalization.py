"""Incrementally update QC status and TPM values as each sample's counts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyseq.operators.normalization import (
    length_lookup,
    rate_totals,
    scale_to_tpm,
    with_rates,
)
from tallyseq.operators.quality import (
    DEFAULT_THRESHOLDS,
    QcLimits,
    sample_qc,
    with_qc_status,
)
from tallyseq.plans.normalization import SAMPLE_QC, checked_lengths
from tallyseq.scaling.lookup import Lookup
from tallyseq.sources import schemas
from tallyseq.sources.schemas import conform_to_schema
from tallyseq.sources.scratch import checkpoint
from tallyseq.sources.store import TableStore
from tallyseq.streaming.sink import merge_batch_totals, write_stream_to_store

RATES_TABLE = "expression_rates"
SAMPLE_TOTALS_TABLE = "sample_totals"


def maintain_sample_qc(
    counts_df: DataFrame,
    folder: str,
    thresholds: QcLimits = DEFAULT_THRESHOLDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each sample's latest QC result into ``sample_qc``. Streaming state is three numbers per sample."""

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, "sample_id", "left_anti").unionByName(
            updates_df
        )

    def process_batch(store: TableStore, updates_df: DataFrame) -> None:
        store.merge(SAMPLE_QC, checkpoint(updates_df), "sample_id", upsert)

    qc_df = sample_qc(
        conform_to_schema(counts_df, schemas.COUNTS_SCHEMA, "the counts"), thresholds
    )
    return write_stream_to_store(
        qc_df, folder, process_batch, trigger_interval, output_mode="update"
    )


def maintain_normalized(
    counts_df: DataFrame,
    folder: str,
    lengths_df: DataFrame | None = None,
    thresholds: QcLimits = DEFAULT_THRESHOLDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the normalized table. Use ``read_normalized`` to read it.

    One additional read changes the TPM of every row in its sample, so storing TPM would rewrite the full history
    of a control sample that appears in every batch. The data is therefore split into two tables that are
    committed together: append-only rates per row, and mutable totals and QC status per sample.
    """
    gene_lengths = length_lookup(checked_lengths(lengths_df))

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        totals_df = rate_totals(
            store.append(RATES_TABLE, with_rates(batch_df, gene_lengths))
        )
        merge_batch_totals(
            store,
            SAMPLE_TOTALS_TABLE,
            totals_df,
            ["sample_id"],
            lambda df: with_qc_status(df, thresholds),
        )

    return write_stream_to_store(
        conform_to_schema(counts_df, schemas.COUNTS_SCHEMA, "the counts"),
        folder,
        process_batch,
        trigger_interval,
    )


def read_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows written by ``maintain_normalized`` and scale them to TPM using the current sample totals."""
    rates_df, totals_df = (
        spark.read.parquet(f"{folder}/{table}")
        for table in (RATES_TABLE, SAMPLE_TOTALS_TABLE)
    )
    return scale_to_tpm(rates_df, Lookup(totals_df, ["sample_id"]))
