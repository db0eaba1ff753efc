"""Change tracking for samples that a site redelivers. Staging hides these changes by keeping only the latest version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.operators.staging import KEY_COLUMNS, PRECEDENCE_COLUMNS, get_valid_rows
from tallyseq.scaling.lookup import attach
from tallyseq.scaling.ordering import running_max, with_running_aggregates


def delivery_revisions(loads: DataFrame) -> DataFrame:
    """Summarize each redelivery of a sample by comparing every gene with its previous version.

    Returns one row per sample and loaded_at, excluding the initial load. Of the n_genes delivered, n_added are new,
    n_changed have a different TPM and n_rejudged have a different qc_pass. largest_shift is the maximum absolute
    change in log2(TPM + 1). Invalid rows and rows with a null loaded_at are ignored.
    """
    valid = get_valid_rows(loads).filter(F.col("loaded_at").isNotNull())
    load_ranges = valid.groupBy("sample_id").agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
    )
    reloaded = attach(
        valid, load_ranges.filter(F.col("first") < F.col("last")), ["sample_id"]
    )
    deduped = reloaded.groupBy(*KEY_COLUMNS, "first", "loaded_at").agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("now")
    )
    versions = with_running_aggregates(
        deduped, KEY_COLUMNS, ["loaded_at"], before=running_max("now")
    )

    current, previous = F.col("now"), F.col("before")
    return (
        versions.filter(F.col("loaded_at") > F.col("first"))
        .groupBy("sample_id", "loaded_at")
        .agg(
            F.count("*").alias("n_genes"),
            F.count_if(previous.isNull()).alias("n_added"),
            F.count_if(current["tpm"] != previous["tpm"]).alias("n_changed"),
            F.count_if(
                previous.isNotNull()
                & ~current["qc_pass"].eqNullSafe(previous["qc_pass"])
            ).alias("n_rejudged"),
            F.max(
                F.abs(F.log2(current["tpm"] + 1) - F.log2(previous["tpm"] + 1))
            ).alias("largest_shift"),
        )
    )
