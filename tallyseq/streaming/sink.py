"""Exactly-once streaming sink that commits micro-batches to a ``TableStore``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyseq.sources.scratch import checkpoint
from tallyseq.sources.store import TableStore


def write_stream_to_store(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[TableStore, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch as a single commit to the store in ``folder``.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is not applied twice.
    """
    store = TableStore(stream_df.sparkSession, folder)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("last_batch", -1):
            process_batch(store, batch_df)
            store.commit(last_batch=batch_id)
        else:
            # Evaluate the replayed batch anyway: stateful operators only update their state when it is computed.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.folder}/_stream")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def merge_batch_totals(
    store: TableStore,
    table: str,
    totals_df: DataFrame,
    keys: Sequence[str],
    derive_columns: Callable[[DataFrame], DataFrame],
) -> None:
    """Add a batch's totals to the stored totals, then recompute the remaining columns with ``derive_columns``.

    The first of ``keys`` is the bucket key and determines which buckets are rewritten.
    """

    def add_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return derive_columns(
            sum_by_keys(
                updates_df.unionByName(existing_df.select(*updates_df.columns)), keys
            )
        )

    store.merge(table, checkpoint(totals_df), keys[0], add_totals)
