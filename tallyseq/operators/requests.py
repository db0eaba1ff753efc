"""Match requested series against the download cache."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.identifiers import archive_path, clean_id, series_file_name


def download_manifest(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Return one row per requested accession, with its archive path and download status."""
    accession = F.coalesce(clean_id("accession"), F.lit("")).alias("accession")
    requested_series = requests.groupBy(accession).agg(
        F.count("*").alias("n_requests"),
        F.min("requested_at").alias("first_requested_at"),
    )
    status = (
        F.when(F.col("archive_path").isNull(), "INVALID")
        .when(F.col("file_name").isNotNull(), "CACHED")
        .otherwise("TO_FETCH")
    )
    return (
        requested_series.join(
            cache.select("file_name"),
            F.col("file_name") == series_file_name("accession"),
            "left",
        )
        .withColumn("archive_path", archive_path("accession"))
        .withColumn("status", status)
        .drop("file_name")
    )


def get_requested_files(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the file_name and series_id of each cached file that belongs to a requested accession."""
    requested_series = requests.select(
        clean_id("accession").alias("series_id")
    ).distinct()
    return cache.select("file_name", "series_id").join(
        requested_series, "series_id", "left_semi"
    )
