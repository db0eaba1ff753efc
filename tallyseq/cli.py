"""Gene-expression counts on Spark, from archive text files to ranked tumour-normal signatures.

An input table is a Parquet file or folder, such as FOLDER/TABLE for a table that another command wrote.
"""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyseq.errors import ConcurrentWriteError, DataQualityError, SchemaError
from tallyseq.operators.quality import DEFAULT_THRESHOLDS, QcLimits
from tallyseq.plans import ingestion, normalization, validation, warehouse
from tallyseq.queries import all_queries
from tallyseq.session import build_session
from tallyseq.sources import archives, schemas
from tallyseq.streaming.warehouse import maintain_signatures

logger = logging.getLogger("tallyseq")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its input is unusable or a check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (SchemaError, DataQualityError, ConcurrentWriteError) as error:
        logger.error("%s", error)
        return 1
    return 0


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse a folder of plain or gzip series files into the tables expression and sample_metadata."""
    if options.accessions:
        store = ingestion.ingest_requested(
            spark, options.accessions, options.downloads, options.output
        )
    elif options.plain:
        store = ingestion.ingest_series(
            archives.read_plain_files(spark, options.downloads), options.output
        )
    else:
        store = ingestion.ingest_archives(spark, options.downloads, options.output)
    store.read(ingestion.FILES).show(truncate=40)


def normalize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a wide count matrix, or long counts, into the tables expression_normalized and sample_qc."""
    counts = spark.read.parquet(options.counts)
    lengths = spark.read.parquet(options.lengths) if options.lengths else None
    limits = QcLimits(
        options.min_library_size, options.min_detected_genes, options.max_mito_fraction
    )
    if "raw_count" in counts.columns:
        normalization.normalize_counts(counts, options.output, lengths, limits)
    else:
        normalization.normalize_matrix(
            spark, options.counts, options.output, lengths, limits
        )


def validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the acceptance checks on a normalised table and its QC table."""
    expression = spark.read.parquet(options.normalized)
    qc = spark.read.parquet(options.qc)
    lengths = spark.read.parquet(options.lengths) if options.lengths else None
    validation.validate_normalized(expression, qc, lengths).show()


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a normalised table to a warehouse's expression_raw as one load, and stage it."""
    stamp = warehouse.add_load(
        spark.read.parquet(options.normalized),
        options.warehouse,
        load_id=options.load_id,
    )
    logger.info("The load is stamped %s", stamp)


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage newly delivered rows, then rebuild the tables gene_expression and signatures."""
    job = warehouse.build_warehouse if options.full else warehouse.refresh_warehouse
    store = job(
        spark.read.parquet(options.loads),
        spark.read.parquet(options.metadata),
        options.warehouse,
    )
    store.read(warehouse.SIGNATURES).groupBy("direction").count().show()


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the signatures current as Parquet files of delivered rows appear in a folder."""
    loads = spark.readStream.schema(schemas.DELIVERED_SCHEMA).parquet(options.loads)
    metadata = spark.read.parquet(options.metadata)
    maintain_signatures(
        loads, metadata, options.warehouse, options.every
    ).awaitTermination()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options.output)


def show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the first rows of a table, or copy it to a plain Parquet folder."""
    _write_or_show(spark.read.parquet(options.table), options.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyseq", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[SparkSession, argparse.Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(path)
        return added

    ingesting = add(ingest, "downloads", "output").add_mutually_exclusive_group()
    ingesting.add_argument(
        "--plain",
        action="store_true",
        help="no file is compressed: split long ones across tasks",
    )
    ingesting.add_argument(
        "--accessions",
        nargs="+",
        help="add only these series, skipping files already ingested",
    )

    normalizing = add(normalize, "counts", "output")
    normalizing.add_argument(
        "--lengths",
        help="a table of gene_id and gene_length; by default all are equally long",
    )
    normalizing.add_argument(
        "--min-library-size", type=float, default=DEFAULT_THRESHOLDS.min_library_size
    )
    normalizing.add_argument(
        "--min-detected-genes", type=int, default=DEFAULT_THRESHOLDS.min_detected_genes
    )
    normalizing.add_argument(
        "--max-mito-fraction", type=float, default=DEFAULT_THRESHOLDS.max_mito_fraction
    )

    validating = add(validate, "normalized", "qc")
    validating.add_argument(
        "--lengths",
        help="the table of gene lengths that the counts were normalised with",
    )

    loading = add(load, "normalized", "warehouse")
    loading.add_argument(
        "--load-id",
        type=int,
        help="by default a hash of the rows; a known id changes nothing",
    )

    refreshing = add(refresh, "loads", "metadata", "warehouse")
    refreshing.add_argument(
        "--full", action="store_true", help="stage all rows anew, late ones included"
    )

    following = add(follow, "loads", "metadata", "warehouse")
    following.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )

    querying = add(query)
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in all_queries().items()
    )
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    querying.add_argument("data_dir")
    for printing in (querying, add(show, "table")):
        printing.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of printing some",
        )
    return parser
