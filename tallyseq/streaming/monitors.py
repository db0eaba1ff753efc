"""Streaming data quality metrics for the input feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyseq.functions.identifiers import clean_id
from tallyseq.functions.labels import UNKNOWN
from tallyseq.operators.catalogue import get_min_per_sample
from tallyseq.operators.quality import (
    library_qc_aggregates,
    mito_fraction,
    usable_counts,
)
from tallyseq.operators.staging import is_valid_delivery
from tallyseq.scaling.lookup import Lookup
from tallyseq.sources import schemas
from tallyseq.sources.schemas import conform_to_schema
from tallyseq.sources.scratch import checkpoint_with_metrics
from tallyseq.sources.store import TableStore
from tallyseq.streaming.sink import (
    merge_batch_totals,
    sum_by_keys,
    write_stream_to_store,
)

DAILY_LOADS_TABLE = "daily_loads"
SAMPLE_DAYS_TABLE = "sample_days"
PLATFORM_WINDOWS_TABLE = "platform_windows"

LATE_ARRIVAL_THRESHOLD = "24 HOURS"


def monitor_loads(
    loads_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_loads``: counts of rows, distinct samples, and invalid, failed or late rows per arrival day.

    ``sample_days`` stores the (day, sample) pairs already seen, so that the distinct sample count is exact.
    """
    dedup_keys = ["arrival_day", "sample_id"]

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        totals_df, metrics = checkpoint_with_metrics(
            _aggregate_loads_by_sample_day(batch_df), first_day=F.min("arrival_day")
        )
        new_keys_df = totals_df.select(*dedup_keys).dropna()
        if SAMPLE_DAYS_TABLE in store:
            existing_keys_df = store.read(SAMPLE_DAYS_TABLE).filter(
                F.col("arrival_day") >= F.lit(metrics["first_day"])
            )
            new_keys_df = new_keys_df.join(existing_keys_df, dedup_keys, "left_anti")
        new_samples_df = store.append(SAMPLE_DAYS_TABLE, new_keys_df).withColumn(
            "n_samples", F.lit(1)
        )
        counts_df = (
            totals_df.unionByName(new_samples_df, allowMissingColumns=True)
            .drop("sample_id")
            .fillna(0)
        )
        merge_batch_totals(
            store,
            DAILY_LOADS_TABLE,
            sum_by_keys(counts_df, ["arrival_day"]),
            ["arrival_day"],
            _select_daily_columns,
        )

    loads_df = conform_to_schema(
        loads_df, schemas.RAW_LOADS_SCHEMA, "the delivered rows"
    )
    return write_stream_to_store(loads_df, folder, process_batch, trigger_interval)


def _aggregate_loads_by_sample_day(loads_df: DataFrame) -> DataFrame:
    day = F.col("arrived_at").cast("date").alias("arrival_day")
    return loads_df.groupBy(day, clean_id("sample_id").alias("sample_id")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_valid_delivery()).alias("n_invalid"),
        F.count_if(~F.col("qc_pass")).alias("n_failed"),
        F.count_if(
            F.expr(f"arrived_at > loaded_at + INTERVAL {LATE_ARRIVAL_THRESHOLD}")
        ).alias("n_late"),
        F.count_if(F.col("loaded_at").isNull()).alias("n_unstamped"),
    )


def _select_daily_columns(days: DataFrame) -> DataFrame:
    return days.select(
        "arrival_day",
        "n_rows",
        "n_samples",
        "n_invalid",
        "n_failed",
        "n_late",
        "n_unstamped",
    )


def monitor_platforms(
    counts_df: DataFrame,
    metadata_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each platform's zero-count and mitochondrial fractions in ``platform_windows``.

    Uses two-week sliding windows that start every Monday. Counts are pre-aggregated by sample and day before
    the catalogue join, so a heavily sequenced control sample contributes only a few rows to it.
    """
    platform_lookup = Lookup(
        get_min_per_sample(metadata_df, "platform_id", "platform_id"), ["sample_id"]
    )
    window_keys = ["window_start", "platform_id"]
    # Windows are aligned to the Unix epoch, a Thursday; the four-day offset makes them start on Mondays.
    sliding_window = F.window(
        F.col("day").cast("timestamp_ntz"), "14 days", "7 days", "4 days"
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        enriched_df = platform_lookup.attach(
            _aggregate_daily_counts(batch_df), "left"
        ).fillna(UNKNOWN, ["platform_id"])
        windowed_df = enriched_df.withColumn(
            "window_start", sliding_window["start"].cast("date")
        ).drop("sample_id", "day")
        merge_batch_totals(
            store,
            PLATFORM_WINDOWS_TABLE,
            sum_by_keys(windowed_df, window_keys),
            window_keys,
            _with_shares,
        )

    return write_stream_to_store(
        conform_to_schema(counts_df, schemas.TIMESTAMPED_COUNTS_SCHEMA, "the counts"),
        folder,
        process_batch,
        trigger_interval,
    )


def _aggregate_daily_counts(counts_df: DataFrame) -> DataFrame:
    day = F.col("counted_at").cast("date").alias("day")
    totals_df = (
        usable_counts(counts_df)
        .groupBy("sample_id", day)
        .agg(F.count("*").alias("n_rows"), *library_qc_aggregates())
    )
    return totals_df.withColumn("sample_id", clean_id("sample_id"))


def _with_shares(windows: DataFrame) -> DataFrame:
    zero_share = (F.col("n_rows") - F.col("detected_genes")) / F.col("n_rows")
    return windows.withColumns(
        {"zero_share": zero_share, "mito_fraction": mito_fraction()}
    )
