"""Normalisation and parsing of gene, sample and series ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyseq.functions import ColumnOrName, as_column

# Id and file naming conventions of the archive and the gene catalogues.
SAMPLE_PREFIX = "GSM"
SERIES_PATTERN = r"^GSE[0-9]+\z"
SERIES_FILE_SUFFIX = "_series_matrix.txt.gz"
STABLE_GENE_PREFIX = "ENSG"
MITOCHONDRIAL_PREFIX = "MT-"


def clean_id(text: ColumnOrName) -> Column:
    """Normalise an id or label for matching by trimming spaces and uppercasing it."""
    return F.upper(F.trim(text))


def clean_ids(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that applies ``clean_id`` to the named columns."""
    return {name: clean_id(name) for name in names}


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim spaces and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def unquote(field: ColumnOrName) -> Column:
    """Strip leading and trailing double quotes and spaces from a text field."""
    return F.btrim(field, F.lit('" '))


def is_mitochondrial(gene_id: ColumnOrName) -> Column:
    """Check whether an id has the mitochondrial prefix, ignoring case. The id is not trimmed."""
    return (
        F.upper(F.substring(gene_id, 1, len(MITOCHONDRIAL_PREFIX)))
        == MITOCHONDRIAL_PREFIX
    )


def symbol_from_id(gene_id: ColumnOrName) -> Column:
    """Derive a fallback display symbol for a gene that has none in the annotation."""
    gene_id = as_column(gene_id)
    short_symbol = F.concat(F.lit("GENE_"), F.right(gene_id, F.lit(5)))
    return F.when(gene_id.startswith(STABLE_GENE_PREFIX), short_symbol).otherwise(
        gene_id
    )


def biotype_from_id(gene_id: ColumnOrName) -> Column:
    """Infer the biotype from the id alone. Genes identified by a symbol are usually protein-coding."""
    gene_id = as_column(gene_id)
    return (
        F.when(gene_id.startswith(MITOCHONDRIAL_PREFIX), "mitochondrial")
        .when(gene_id.startswith(STABLE_GENE_PREFIX), "unknown")
        .otherwise("protein_coding")
    )


def series_file_name(accession: ColumnOrName) -> Column:
    return F.concat(accession, F.lit(SERIES_FILE_SUFFIX))


def archive_path(accession: ColumnOrName) -> Column:
    """Build the archive path of a series (1,000 series per directory), or null for a malformed accession."""
    accession = as_column(accession)
    parent_dir = F.regexp_replace(accession, r"[0-9]{1,3}\z", "nnn")
    path = F.concat_ws(
        "/", parent_dir, accession, F.lit("matrix"), series_file_name(accession)
    )
    return F.when(accession.rlike(SERIES_PATTERN), path)
