"""Input schemas and the validation that jobs run before using an input."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyseq.errors import SchemaError

STRING = StringType()
DOUBLE = DoubleType()
BIGINT = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampNTZType()

# Source types that may be cast to each declared type.
_CASTABLE_TYPES = {
    DOUBLE: NumericType,
    BIGINT: IntegralType,
    BOOLEAN: IntegralType,
    TIMESTAMP: TimestampType,
}


def _schema(*bases: StructType, **columns: DataType) -> StructType:
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Schemas required by the jobs.
FILES = _schema(file_name=STRING, file_bytes=BINARY)
CACHED_FILES_SCHEMA = _schema(FILES, series_id=STRING)
LINES_SCHEMA = _schema(file_name=STRING, line_no=BIGINT, line_text=STRING)
TIMESTAMPED_LINES_SCHEMA = _schema(LINES_SCHEMA, fetched_at=TIMESTAMP)
COUNTS_SCHEMA = _schema(gene_id=STRING, sample_id=STRING, raw_count=DOUBLE)
TIMESTAMPED_COUNTS_SCHEMA = _schema(COUNTS_SCHEMA, counted_at=TIMESTAMP)
GENE_LENGTHS_SCHEMA = _schema(gene_id=STRING, gene_length=DOUBLE)
GENE_SYMBOLS_SCHEMA = _schema(GENE_LENGTHS_SCHEMA, gene_symbol=STRING)
CONDITIONS_SCHEMA = _schema(sample_id=STRING, condition=STRING)
EXPRESSION_SCHEMA = _schema(
    sample_id=STRING,
    gene_id=STRING,
    raw_count=DOUBLE,
    tpm=DOUBLE,
    log2_tpm_plus1=DOUBLE,
)
NORMALIZED_SCHEMA = _schema(EXPRESSION_SCHEMA, qc_pass=BOOLEAN, qc_fail_reason=STRING)
DELIVERED_SCHEMA = _schema(NORMALIZED_SCHEMA, loaded_at=TIMESTAMP)
RAW_LOADS_SCHEMA = _schema(DELIVERED_SCHEMA, arrived_at=TIMESTAMP, load_id=BIGINT)
MITO_FRACTIONS_SCHEMA = _schema(sample_id=STRING, mito_fraction=DOUBLE)

# Schemas of the tables in a data folder. The wide count matrix is omitted because its columns depend on its samples.
INPUT_SCHEMAS = {
    "series_requests": _schema(
        request_id=BIGINT, accession=STRING, requested_at=TIMESTAMP
    ),
    "archive_files": _schema(CACHED_FILES_SCHEMA, fetched_at=TIMESTAMP),
    "series_lines": _schema(TIMESTAMPED_LINES_SCHEMA, series_id=STRING),
    "read_counts": _schema(TIMESTAMPED_COUNTS_SCHEMA, run_id=BIGINT),
    "expression_loads": RAW_LOADS_SCHEMA,
    "sample_metadata": _schema(
        CONDITIONS_SCHEMA,
        tissue=STRING,
        organism=STRING,
        platform_id=STRING,
        geo_accession=STRING,
    ),
    "gene_annotation": _schema(
        GENE_SYMBOLS_SCHEMA, gene_biotype=STRING, chromosome=STRING
    ),
}


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the columns of ``schema``, or raise ``SchemaError`` listing all missing or incompatible ones."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual_type = actual_types.get(field.name)
        accepted_types = (
            type(field.dataType),
            NullType,
            _CASTABLE_TYPES.get(field.dataType, ()),
        )
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif not isinstance(actual_type, accepted_types):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Cannot use {table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def with_source_file_field(schema: StructType, df: DataFrame) -> StructType:
    """Add file_name, which identifies each row's source series file, to ``schema`` if ``df`` has that column."""
    return _schema(schema, file_name=STRING) if "file_name" in df.columns else schema
