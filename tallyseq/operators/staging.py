"""Staging layer: validate, clean and deduplicate delivered expression rows to one per gene and sample."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.identifiers import blank_to_null, clean_id
from tallyseq.functions.numbers import (
    finite_or_null,
    is_measurement,
    timestamp_ntz_literal,
)
from tallyseq.scaling.packed_groups import PackedGroups, greatest_rows

KEY_COLUMNS = ["gene_id", "sample_id"]

# Deduplication keeps the row that sorts highest on these columns, with nulls lowest. The latest load takes
# precedence, and the other columns break ties deterministically so the result never depends on row order.
PRECEDENCE_COLUMNS = [
    "loaded_at",
    "tpm",
    "raw_count",
    "log2_tpm_plus1",
    "qc_pass",
    "qc_fail_reason",
]


def is_valid_delivery() -> Column:
    """Return a predicate for rows with both ids and a valid count and TPM. Never evaluates to null."""
    has_ids = F.col("gene_id").isNotNull() & F.col("sample_id").isNotNull()
    return has_ids & is_measurement("tpm") & is_measurement("raw_count")


def _clean_loads(loads: DataFrame) -> DataFrame:
    return loads.select(
        clean_id("gene_id").alias("gene_id"),
        clean_id("sample_id").alias("sample_id"),
        "raw_count",
        "tpm",
        finite_or_null("log2_tpm_plus1").alias("log2_tpm_plus1"),
        "qc_pass",
        blank_to_null("qc_fail_reason").alias("qc_fail_reason"),
        "loaded_at",
    )


def get_valid_rows(loads: DataFrame) -> DataFrame:
    """Return the valid rows, cleaned to the staging schema. The result may still contain duplicate keys."""
    return _clean_loads(loads.filter(is_valid_delivery()))


def stage(loads: DataFrame, n_buckets: int = 1) -> DataFrame:
    """Return the latest valid row per cleaned key. An invalid correction never replaces an older valid row."""
    return deduplicate_by_precedence(get_valid_rows(loads), n_buckets=n_buckets)


def deduplicate_by_precedence(
    df: DataFrame, precedence: Sequence[str] = PRECEDENCE_COLUMNS, n_buckets: int = 1
) -> DataFrame:
    """Keep the full row that sorts highest by ``precedence`` for each key.

    Duplicates are dropped map-side before a single shuffle, which also co-locates the samples in each of a stored
    table's ``n_buckets`` buckets. Scans ``df`` twice.
    """
    other_columns = [
        name for name in df.columns if name not in (*KEY_COLUMNS, *precedence)
    ]
    compact_df, sort_columns = _strip_derivable_logs(df, [*precedence, *other_columns])
    groups = PackedGroups(compact_df, "sample_id", "gene_id", n_buckets)
    if n_buckets > 1 or not groups.is_small:
        deduplicate = partial(
            greatest_rows, keys=["sample_id", "gene_id"], precedence=sort_columns
        )
        return _restore_derivable_logs(
            groups.apply(deduplicate, compact_df.schema, thin=deduplicate)
        )
    top_row = F.max(F.struct(*precedence, *other_columns)).alias("winner")
    # Input rows are clustered by sample, so sample_id is the cheaper leading sort key for the aggregate.
    return (
        df.groupBy("sample_id", "gene_id")
        .agg(top_row)
        .select(*KEY_COLUMNS, "winner.*")
        .select(*df.columns)
    )


def _strip_derivable_logs(
    df: DataFrame, sort_columns: list[str]
) -> tuple[DataFrame, list[str]]:
    """Null out log values that can be recomputed bit for bit from TPM, as they take nearly half of a compressed row.

    ``_log_side`` records how each log value compares with the derived one, which preserves the ordering by
    ``sort_columns`` among rows with equal TPM. Returns the compacted DataFrame and its sort columns.
    """
    log_index = (
        sort_columns.index("log2_tpm_plus1") if "log2_tpm_plus1" in sort_columns else 0
    )
    if "tpm" not in sort_columns[:log_index]:
        return df, sort_columns
    log_tpm = F.col("log2_tpm_plus1")
    derived = F.log2(F.col("tpm") + 1)
    sign = (
        F.when(log_tpm < derived, -1)
        .when((log_tpm == derived) & (log_tpm != 0), 0)
        .when(log_tpm.isNotNull(), 1)
    )
    compact_df = df.withColumn("_log_side", sign).withColumn(
        "log2_tpm_plus1", F.when(F.col("_log_side") != 0, log_tpm)
    )
    return compact_df, [
        *sort_columns[:log_index],
        "_log_side",
        *sort_columns[log_index:],
    ]


def _restore_derivable_logs(compact_df: DataFrame) -> DataFrame:
    if "_log_side" not in compact_df.columns:
        return compact_df
    log_tpm = F.when(F.col("_log_side") == 0, F.log2(F.col("tpm") + 1)).otherwise(
        F.col("log2_tpm_plus1")
    )
    return compact_df.withColumn("log2_tpm_plus1", log_tpm).drop("_log_side")


def find_pending_upserts(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Diff ``stage(loads)`` against ``staged``, returning INSERTED and UPDATED rows with their previous values."""
    target = staged.select(
        *KEY_COLUMNS, F.struct(*PRECEDENCE_COLUMNS).alias("previous")
    )
    source, previous = stage(loads), F.col("previous")
    changes = source.join(target, ["sample_id", "gene_id"], "left").filter(
        ~previous.eqNullSafe(F.struct(*PRECEDENCE_COLUMNS))
    )
    return changes.select(
        *source.columns,
        F.when(previous.isNull(), "INSERTED").otherwise("UPDATED").alias("action"),
        previous["tpm"].alias("previous_tpm"),
        previous["loaded_at"].alias("previous_loaded_at"),
    )


def trace_keys(loads: DataFrame) -> DataFrame:
    """Deduplicate like ``stage``, but keep every delivered key and add an n_delivered count and is_staged flag."""
    per_key = (
        _clean_loads(loads)
        .groupBy("sample_id", "gene_id")
        .agg(
            F.count("*").alias("n_delivered"),
            F.max(F.when(is_valid_delivery(), F.struct(*PRECEDENCE_COLUMNS))).alias(
                "winner"
            ),
        )
    )
    return per_key.select(
        *KEY_COLUMNS,
        "n_delivered",
        F.col("winner").isNotNull().alias("is_staged"),
        "winner.*",
    )


def get_watermark(df: DataFrame) -> datetime | None:
    """Return the maximum loaded_at, or None if no row has one."""
    return df.agg(F.max("loaded_at")).first()[0]


def filter_after_watermark(loads: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return rows with loaded_at strictly after ``watermark``, or all rows if it is None."""
    return (
        loads
        if watermark is None
        else loads.filter(F.col("loaded_at") > timestamp_ntz_literal(watermark))
    )


def filter_arrived_before(loads: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return rows that arrived strictly before ``cutoff``, or all rows if it is None."""
    return (
        loads
        if cutoff is None
        else loads.filter(F.col("arrived_at") < timestamp_ntz_literal(cutoff))
    )


def audit_watermarks(loads: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Count the newly arrived rows that the watermark accepts or skips, per incremental run and load.

    One run happens at each of the ascending ``cutoffs``, plus a final run after the last row has arrived.
    """
    cutoff_flags = (
        (F.col("arrived_at") >= timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    loads_with_run = loads.withColumn("run_no", sum(cutoff_flags, F.lit(1)))
    run_no = F.col("run_no")
    loaded_at = F.col("loaded_at")
    watermark = F.col("high_mark")
    watermark_exprs = (
        F.max(F.when(run_no < run, loaded_at)) for run in range(1, len(cutoffs) + 2)
    )
    watermarks = (
        loads_with_run.filter(is_valid_delivery())
        .agg(F.array(*watermark_exprs))
        .scalar()
    )
    return (
        loads_with_run.withColumn("high_mark", F.element_at(watermarks, run_no))
        .groupBy("run_no", "load_id", "high_mark")
        .agg(
            F.count_if(watermark.isNull() | (loaded_at > watermark)).alias("n_taken"),
            F.count_if(loaded_at == watermark).alias("n_tied"),
            F.count_if(loaded_at < watermark).alias("n_late"),
            F.count_if(watermark.isNotNull() & loaded_at.isNull()).alias("n_unstamped"),
        )
    )


def summarize_samples(staged: DataFrame, load_timestamp: datetime) -> DataFrame:
    """Summarize the staging table per sample, including the number of genes loaded at ``load_timestamp``."""
    return staged.groupBy("sample_id").agg(
        F.count("*").alias("n_genes"),
        F.count_if(F.col("loaded_at") == timestamp_ntz_literal(load_timestamp)).alias(
            "n_new_genes"
        ),
        F.count_if("qc_pass").alias("n_passing_genes"),
        F.sum("tpm").alias("total_tpm"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
