"""Query tests with hand-computed expected results, as a check independent of the reference SQL."""

import math
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyseq.queries import all_queries
from tallyseq.sources.schemas import INPUT_SCHEMAS
from tests.made_up import BEGIN, END, make_load_row
from tests.support import make_arrow_table, collect_sorted_rows

# Synthetic series matrix file.
SERIES = [
    '!Sample_title\t"first"\t"second"',
    "!Sample_geo_accession\tGSM1\tGSM2\tGSM3",
    "!Sample_characteristics_ch1\tage: 60\tage: 70",
    "!Sample_empty",
    "!Sample_characteristics_ch1\tkind: tumor",
    "!Sample_TITLE\t\t\tthird",
    BEGIN,
    "ID_REF\tGSM1\tGSM2",
    "A\t1\tNA",
    "B\t2",
    'C\t""\t3',
    "D\t4\t5\t6",
    END,
]
SERIES_LINE_ROWS = [
    {"file_name": "F", "line_no": line_no, "line_text": text}
    for line_no, text in enumerate(SERIES, start=1)
]
COUNT_MATRIX = pa.table(
    {
        "gene_id": ["kras ", "KRAS", "ENSG00000012345", "MT-ND1", None],
        "gsm1": [None, math.inf, -1, 0, 5],
    }
)


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    def run_query(query: str, **tables: list | pa.Table) -> DataFrame:
        for name, rows in tables.items():
            table = (
                rows
                if isinstance(rows, pa.Table)
                else make_arrow_table(rows, INPUT_SCHEMAS[name])
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return all_queries()[query](spark, str(tmp_path))

    return run_query


def make_expression_rows(gene_id: str, *values: float) -> list[dict]:
    """Build rows for one gene with the given log2(TPM + 1) values in samples S0, S1, etc."""
    return [
        make_load_row(gene_id, f"S{index}", 2.0**value - 1)
        for index, value in enumerate(values)
    ]


def make_sample_metadata(**columns: str) -> list[dict]:
    """Build metadata for samples S0, S1, etc. Each column is a whitespace-separated string with one value per sample."""
    rows = zip(*(values.split() for values in columns.values()))
    return [
        {"sample_id": f"S{index}", **dict(zip(columns, row))}
        for index, row in enumerate(rows)
    ]


def counts(sample_id: str, **gene_counts: float) -> list[dict]:
    return [
        {"gene_id": gene, "sample_id": sample_id, "raw_count": count, "run_id": 1}
        for gene, count in gene_counts.items()
    ]


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_matrix_profile(run):
    assert collect_sorted_rows(run("matrix_profile", count_matrix=COUNT_MATRIX)) == [
        ("GSM1", 5, 4, 1, 1, 1, 1, 1)
    ]


def test_annotate_genes(run):
    annotations = [("KRAS", 5000.0, "K-ras", "protein_coding", "12")]
    assert collect_sorted_rows(
        run("annotate_genes", count_matrix=COUNT_MATRIX, gene_annotation=annotations)
    ) == [
        ("ENSG00000012345", "GENE_12345", "unknown", None, False),
        ("KRAS", "K-ras", "protein_coding", "12", True),
        ("MT-ND1", "MT-ND1", "mitochondrial", None, False),
    ]


def test_qc_summary(run):
    reads = (
        counts("S0", **{f"G{index}": 100 for index in range(5_000)})
        + counts("S1", A=1e6)
        + counts("S9", **{"MT-1": 1})
    )
    assert collect_sorted_rows(
        run(
            "qc_summary",
            read_counts=reads,
            sample_metadata=make_sample_metadata(geo_accession="GSE1 GSE1"),
        )
    ) == approx_rows(
        ("ALL", "", 3, 1, 100 / 3, 1, 2, 1),
        ("SERIES", "GSE1", 2, 1, 50, 0, 1, 0),
        ("UNLISTED", "", 1, 0, 0, 1, 1, 1),
    )


def test_saturation_curves(run):
    curve = run("saturation_curves", read_counts=counts("S", A=1, B=2, C=0)).filter(
        "depth_fraction = 0.5"
    )
    assert collect_sorted_rows(curve) == approx_rows(("S", 0.5, 0.5 + 0.75, 2, 0.625))


def test_gene_length_bias(run):
    lengths = [
        {"gene_id": gene, "gene_length": length}
        for gene, length in zip("ABC", (100, 400, 1600))
    ]
    reads = counts("LINEAR", A=1, B=4, C=16, X=7) + counts("FALLING", A=4, B=2, C=1)
    bias = run("gene_length_bias", read_counts=reads, gene_annotation=lengths)
    assert collect_sorted_rows(bias) == approx_rows(
        ("FALLING", 3, -0.5, -1), ("LINEAR", 3, 1, 1)
    )


def test_delivery_revisions(run):
    loads = [make_load_row(gene, "S", 1) for gene in "ABC"] + [
        make_load_row("A", "ONCE", 1)
    ]
    loads += [
        make_load_row("A", "S", 7, 1),
        make_load_row("B", "S", 1, 1) | {"qc_pass": False},
        make_load_row("D", "S", 1, 1),
    ]
    assert collect_sorted_rows(
        run("delivery_revisions", expression_loads=loads).drop("loaded_at")
    ) == approx_rows(("S", 3, 1, 1, 1, 2))


def test_signature_meta_analysis(run):
    # Log fold changes of 1 and 5, each with variance 2, give Q = 4, a between-series variance of 6 and weights of 1/8.
    metadata = make_sample_metadata(
        condition="tumor tumor normal normal " * 2, geo_accession="X X X X Y Y Y Y"
    )
    pooled = run(
        "signature_meta_analysis",
        expression_loads=make_expression_rows("A", 2, 4, 1, 3, 8, 10, 3, 5),
        sample_metadata=metadata,
    )
    assert collect_sorted_rows(pooled) == approx_rows(("A", 2, 3, 2, 6, 0.75))


def test_variance_by_factor(run):
    metadata = make_sample_metadata(
        condition="tumor tumor normal normal", tissue="liver lung liver lung"
    )
    explained_variance = run(
        "variance_by_factor",
        expression_loads=make_expression_rows("A", 1, 3, 5, 7),
        sample_metadata=metadata,
    )
    assert collect_sorted_rows(explained_variance) == approx_rows(
        ("A", "CONDITION", 4, 2, 0.8, 0.7), ("A", "TISSUE", 4, 2, 0.2, -0.2)
    )


def test_tissue_specificity(run):
    loads = (
        make_expression_rows("EVEN", 2, 2, 2, 2, 2, 2)
        + make_expression_rows("LUNG", 0, 0, 0, 3, 4, 5)
        + make_expression_rows("SOME", 4, 4, 4, 1, 1, 1)
    )
    actual = run(
        "tissue_specificity",
        expression_loads=loads,
        sample_metadata=make_sample_metadata(tissue="liver " * 3 + "lung " * 3),
    )
    assert collect_sorted_rows(actual) == approx_rows(
        ("EVEN", 2, "LIVER", 0), ("LUNG", 2, "LUNG", 1), ("SOME", 2, "LIVER", 0.75)
    )


def test_quantile_normalize(run):
    # The pooled values 1, 2, 4, 8 lie at quantiles 1/8 to 7/8, and each sample is interpolated at 1/4 and 3/4.
    normalized = run(
        "quantile_normalize",
        expression_loads=make_expression_rows("A", 1, 8)
        + make_expression_rows("B", 2, 4),
    )
    assert collect_sorted_rows(normalized) == approx_rows(
        ("A", "S0", 1.5), ("A", "S1", 6), ("B", "S0", 6), ("B", "S1", 1.5)
    )


def test_quantile_normalize_preserves_strict_order_for_large_samples(run):
    loads = [
        row
        for index in range(20_000)
        for row in make_expression_rows(
            f"G{index:05d}", 1 + index / 2_000, 2 + index % 7
        )
    ]
    values = [
        value
        for _, _, value in collect_sorted_rows(
            run("quantile_normalize", expression_loads=loads).filter("sample_id = 'S0'")
        )
    ]
    assert len(set(values)) == 20_000 and values == sorted(values)


def test_signature_enrichment(run):
    loads = [
        row
        for gene, change in zip("ABCDE", (2, 2, 0, 0, 0))
        for row in make_expression_rows(gene, 3 + change, 3)
    ]
    annotations = [
        {"gene_id": gene, "chromosome": chromosome}
        for gene, chromosome in zip("ABCDE", "11122")
    ]
    tables = {
        "sample_metadata": make_sample_metadata(condition="tumor normal"),
        "gene_annotation": annotations,
    }
    enriched = run("signature_enrichment", expression_loads=loads, **tables).filter(
        "category = '1'"
    )
    assert collect_sorted_rows(enriched, "n_hits", "p_value") == approx_rows(
        (2, math.comb(3, 2) / math.comb(5, 2))
    )
