"""Parse the expression table in series text files.

The input is a DataFrame of file_name, line_no and line_text, in any row order. A file's table is delimited by
begin and end markers; its first line is the header, and the rest are data lines, one per gene.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyseq.functions.identifiers import SAMPLE_PREFIX, unquote
from tallyseq.functions.lists import array_to_columns
from tallyseq.functions.numbers import parse_number
from tallyseq.scaling.lookup import Lookup
from tallyseq.settings import get_max_group_rows
from tallyseq.sources.scratch import materialize

# Markers and delimiters of the series text format.
TABLE_BEGIN = "!series_matrix_table_begin"
TABLE_END = "!series_matrix_table_end"
SAMPLE_LINE_PREFIX = "!Sample_"
FIELD_SEPARATOR = "\t"

# Small enough that even a wide file (tens of thousands of samples, but only one line per gene) spans many blocks.
_LINES_PER_BLOCK = 1_000


def extract_data_lines(lines: DataFrame) -> DataFrame:
    """Return every data line with its file's ``header`` fields and its own ``surplus_fields`` count."""
    return _extract_table_lines(lines).filter("NOT is_header").drop("is_header")


def materialize_data_lines(lines: DataFrame) -> tuple[DataFrame, Lookup]:
    """Materialize the output of ``extract_data_lines`` for reuse.

    Returns the data lines without the ``header`` column, and a lookup with one header per file.
    """
    table_lines = materialize(_extract_table_lines(lines).drop("header"))
    headers = table_lines.filter("is_header").select(
        "file_name", _parse_header("line_text")
    )
    return table_lines.filter("NOT is_header").drop("is_header"), Lookup(
        headers, ["file_name"]
    )


def _parse_header(line_col: str) -> Column:
    return F.transform(F.split(line_col, FIELD_SEPARATOR), unquote).alias("header")


def _extract_table_lines(lines: DataFrame) -> DataFrame:
    """Return the header line and the data lines of every file.

    Whether a line is inside the table depends on the nearest preceding marker. To avoid sorting a whole file in
    one task, files are partitioned into blocks of lines. Markers are forward-filled within each block, and one
    summary row per block carries the state across blocks. The text is shuffled only once.
    """
    text = F.col("line_text")
    block_size = min(_LINES_PER_BLOCK, get_max_group_rows(lines.sparkSession))
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    marked_lines = (
        lines.filter(~text.startswith(SAMPLE_LINE_PREFIX))
        .select(
            "file_name",
            "line_no",
            "line_text",
            F.expr(f"line_no DIV {block_size}").alias("block"),
            F.when(text == TABLE_BEGIN, True)
            .when(text == TABLE_END, False)
            .alias("marker"),
        )
        .filter(F.col("block").isNotNull())
        .select(
            "*",
            F.last("marker", True)
            .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("is_open"),
            F.lag("marker", default=False)
            .over(block_window)
            .isNotNull()
            .alias("starts_stretch"),
        )
    )
    # The window already partitions and sorts the lines by block, so a sort-merge join shuffles only the summaries.
    with_context = marked_lines.join(
        _compute_block_context(marked_lines).hint("merge"), ["file_name", "block"]
    )
    in_table = F.col("marker").isNull() & F.coalesce("is_open", "starts_open")
    n_fields = (
        F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit(FIELD_SEPARATOR)))
        + 1
    )
    return with_context.filter(in_table).select(
        "file_name",
        "line_no",
        "line_text",
        "header",
        (n_fields - F.size("header")).alias("surplus_fields"),
        (F.col("line_no") == F.col("header_no")).eqNullSafe(True).alias("is_header"),
    )


def _compute_block_context(marked_lines: DataFrame) -> DataFrame:
    """Return one row per block with its file's header and whether the block starts inside the table."""
    line = F.struct("line_no", "line_text")
    boundary_lines = marked_lines.filter(
        F.col("marker").isNotNull() | F.col("starts_stretch")
    )
    blocks = boundary_lines.groupBy("file_name", "block").agg(
        F.max_by("is_open", "line_no").alias("ends_open"),
        F.min(F.when(F.col("is_open").isNull(), line)).alias("first_before_markers"),
        F.min(F.when(F.col("is_open") & F.col("marker").isNull(), line)).alias(
            "first_after_begin"
        ),
    )
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    continuation_line = F.when(F.col("starts_open"), F.col("first_before_markers"))
    return (
        blocks.withColumn(
            "starts_open", F.last("ends_open", True).over(preceding_window)
        )
        .withColumn(
            "first",
            F.min(F.coalesce(continuation_line, "first_after_begin")).over(file_window),
        )
        .select(
            "file_name",
            "block",
            "starts_open",
            F.col("first.line_no").alias("header_no"),
            _parse_header("first.line_text"),
        )
    )


def parse_expression_cells(data_lines: DataFrame) -> DataFrame:
    """Return one row per accepted data line and sample column; raw_count is null for non-numeric cells."""
    return (
        _explode_sample_fields(data_lines)
        .withColumn("raw_count", parse_number("field"))
        .drop("field")
    )


def get_rejected_lines(data_lines: DataFrame) -> DataFrame:
    """Return the data lines whose field count differs from the header's."""
    reason = F.when(F.col("surplus_fields") < 0, "TOO_FEW_FIELDS").otherwise(
        "TOO_MANY_FIELDS"
    )
    return data_lines.filter(~_is_accepted()).select(
        "file_name",
        "line_no",
        F.lit(0).alias("column_no"),
        reason.alias("reason"),
        F.col("line_text").alias("rejected_text"),
    )


def get_rejected_cells(data_lines: DataFrame) -> DataFrame:
    """Return the empty or non-numeric sample cells of accepted lines."""
    text = unquote("field")
    invalid_cells = _explode_sample_fields(data_lines).filter(
        parse_number("field").isNull()
    )
    return invalid_cells.select(
        "file_name",
        "line_no",
        "column_no",
        F.when(text == "", "EMPTY_CELL").otherwise("NOT_A_NUMBER").alias("reason"),
        text.alias("rejected_text"),
    )


def count_lines_per_file(data_lines: DataFrame) -> DataFrame:
    """Count accepted (n_genes) and rejected (n_rejected) lines for each file that has data lines."""
    return data_lines.groupBy("file_name").agg(
        F.count_if(_is_accepted()).alias("n_genes"),
        F.count_if(~_is_accepted()).alias("n_rejected"),
    )


def parse_wide_rows(data_lines: DataFrame) -> DataFrame:
    """Return one row per accepted data line, with sample_ids and raw_counts as parallel arrays."""

    def filter_sample_fields(fields: Column) -> Column:
        return F.filter(fields, lambda _, index: _is_sample_column(index))

    return data_lines.filter(_is_accepted()).select(
        "file_name",
        "line_no",
        _parse_gene_id(),
        filter_sample_fields(F.col("header")).alias("sample_ids"),
        F.transform(
            filter_sample_fields(F.split("line_text", FIELD_SEPARATOR)), parse_number
        ).alias("raw_counts"),
    )


def build_file_matrix(wide_rows: DataFrame, file_name: str) -> DataFrame:
    """Convert one file's ``parse_wide_rows`` output to gene_id plus one column per sample, as ``melt`` expects.

    Duplicate sample names in the header get the suffixes ``_2``, ``_3`` and so on. A file without accepted
    lines yields an empty DataFrame with only gene_id.
    """
    rows = wide_rows.filter(F.col("file_name") == file_name)
    header = rows.select("sample_ids").first()
    return rows.select(
        "gene_id",
        *array_to_columns(
            "raw_counts", header["sample_ids"] if header else [], ["gene_id"]
        ),
    )


def _explode_sample_fields(data_lines: DataFrame) -> DataFrame:
    index = F.col("index")
    return (
        data_lines.filter(_is_accepted())
        .select("*", _parse_gene_id())
        .select(
            "*",
            F.posexplode(F.split("line_text", FIELD_SEPARATOR)).alias("index", "field"),
        )
        .filter(_is_sample_column(index))
        .select(
            "file_name",
            "line_no",
            (index + 1).alias("column_no"),
            "gene_id",
            F.get("header", index).alias("sample_id"),
            "field",
        )
    )


def _is_accepted() -> Column:
    return F.col("surplus_fields") == 0


def _is_sample_column(index: Column) -> Column:
    return (index > 0) & F.get("header", index).startswith(SAMPLE_PREFIX)


def _parse_gene_id() -> Column:
    return unquote(F.substring_index("line_text", FIELD_SEPARATOR, 1)).alias("gene_id")
