"""A small synthetic dataset with known effects and many edge cases.

All data is synthetic, including the accessions and the deliberately corrupted files.
"""

import gzip
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tallyseq.sources.schemas import INPUT_SCHEMAS
from tests.support import make_arrow_table

GENES = [f"ENSG{index:011d}" for index in range(30)] + ["MT-ND1", "KRAS", "ÉX1", ""]
SAMPLES = [f"GSM{index:03d}" for index in range(100)]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0]

BEGIN = "!series_matrix_table_begin"
END = "!series_matrix_table_end"
_START_TIME = datetime(2025, 1, 6)


def tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(1)
    rows = {
        "series_requests": _make_series_requests(),
        "archive_files": _make_archive_files(),
        "series_lines": _make_series_lines(),
        "read_counts": _make_read_counts(rng),
        "expression_loads": _make_expression_loads(rng),
        "sample_metadata": _make_sample_metadata(),
        "gene_annotation": _make_gene_annotation(),
    }
    arrow_tables = {
        name: make_arrow_table(rows[name], INPUT_SCHEMAS[name]) for name in rows
    } | {"count_matrix": _make_count_matrix(rng)}
    return {
        name: table.take(rng.permutation(len(table)))
        for name, table in arrow_tables.items()
    }


def write(tables_by_name: dict[str, pa.Table], folder: Path) -> str:
    for name, table in tables_by_name.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_series_texts() -> dict[str, list[str]]:
    """Return the lines of each series matrix file, keyed by file name prefix."""
    titles = [
        "resected tumour",
        "adjacent non-tumor",
        "Carcinoma 7",
        "uninvolved margin",
    ]
    return {
        "GSE1": [
            '!Series_title\t"A cancer study"',
            "",
            '!Sample_title\t"PDAC biopsy"\t"abnormal duct"\t"prélevé 組織"',
            '!Sample_geo_accession\t"GSM000"\t"GSM001"\t" gsm900 "',
            '!Sample_characteristics_ch1\t"Tissue : Liver"\t"age:"\t"frozen"\t"surplus"',
            '!Sample_characteristics_ch1\t""\t"ratio: 1:2"',
            "!Sample_title \trenamed",
            "!Sample_geo_accession\tGSM777",
            BEGIN,
            '"ID_REF"\t"GSM000"\tnote\t"GSM001"\tGSM000\tgsm900',
            '"KRAS"\t1\tx\t" 2.5 "\t1e2\t4',
            "MT-ND1\tNA\t\t\t-1\t4",
            "!Sample_description\tinside the table\thealthy",
            "short\t1",
            "long\t1\t2\t3\t4\t5\t",
            "",
            "\t1d\t\t1,5\tInf\t",
            END,
            "after\t1\t2\t3\t4\t5",
            BEGIN,
            BEGIN,
            " kras \t.5\t\t20.\t1e999\t",
        ],
        "GSE2": ["!Sample_geo_accession\tGSM900\tGSMnormal\t\tGSM900", END, "stray\t1"],
        "GSE2-1": ["!Sample_title\tno accession line", BEGIN, "id\tGSM5"],
        "GSE3": [BEGIN, END, BEGIN, "id\tnote", "KRAS\tno sample column", END],
        "GSE4": [
            "\t".join(["!Sample_geo_accession", *SAMPLES[2:]]),
            "\t".join(
                ["!Sample_title", *(titles[index % 4] for index in range(2, 99)), ""]
            ),
            BEGIN,
            "id\tGSM002\tGSM003",
            *(f"{gene}\t{index}\t{index % 3}" for index, gene in enumerate(GENES)),
        ],
        "GSE5": [""],
    }


def _make_series_lines() -> list[dict]:
    return [
        {
            "file_name": f"{name}_series_matrix.txt",
            "line_no": line_no,
            "line_text": text,
            "series_id": name.split("-")[0],
            "fetched_at": _START_TIME,
        }
        for name, lines in make_series_texts().items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_archive_files() -> list[dict]:
    texts = make_series_texts()
    uncompressed = "\n".join(texts["GSE1"]).encode()
    compressed = gzip.compress(uncompressed)
    contents = {
        "GSE1_series_matrix.txt.gz": compressed,
        "GSE1-1_series_matrix.txt.gz": gzip.compress(uncompressed[:70])
        + gzip.compress(uncompressed[70:] + b"\n"),
        "GSE2_series_matrix.txt": "\r\n".join(texts["GSE2"]).encode() + b"\r\n\r\n",
        "GSE3_series_matrix.txt": "\r".join(texts["GSE3"]).encode()
        + b"\r\xff\xfe\x0b\xe2\x80\xa8\xe7\xb5",
        "GSE4_series_matrix.txt.gz": gzip.compress("\n".join(texts["GSE4"]).encode()),
        "GSE5_series_matrix.txt": b"",
        "GSE5-1_series_matrix.txt.gz": gzip.compress(b""),
        "GSE6_series_matrix.txt.gz": compressed[:-20],
        "GSE6-1_series_matrix.txt.gz": compressed[:-8] + bytes(4) + compressed[-4:],
        "GSE6-2_series_matrix.txt.gz": compressed + b"trailing",
        "GSE7_series_matrix.txt.gz": b"<html>Not found</html>",
        "GSE8_series_matrix.txt.gz": b"",
    }
    return [
        {
            "file_name": name,
            "file_bytes": content,
            "series_id": name[:4],
            "fetched_at": _START_TIME,
        }
        for name, content in contents.items()
    ]


def _make_series_requests() -> list[tuple]:
    accessions = [
        "GSE1",
        " gse6 ",
        None,
        "",
        "GSE",
        "GSE12x",
        "GSE1\n",
        "GSE0315",
        "GSE2",
        "gse1",
        "GSE5",
        "GSE٣",
    ]
    return [
        (index, accession, _START_TIME + timedelta(days=14 * index))
        for index, accession in enumerate(accessions)
    ]


def _make_gene_annotation() -> list[dict]:
    lengths = [*INVALID_NUMBERS, 0.0, *range(500, 14_000, 500)]
    return [
        {
            "gene_id": gene,
            "gene_length": length,
            "gene_symbol": f"SYM{index // 2}" if index % 7 else None,
            "gene_biotype": ["protein_coding", "lncRNA", None][index % 3],
            "chromosome": ["1", "2", "X", None][index // 9],
        }
        for index, (gene, length) in enumerate(zip(GENES[2:-2], lengths))
    ]


def _make_sample_metadata() -> list[dict]:
    labels = ["Tumor", "NORMAL", " pdac ", "healthy", "CANCER", "Adjacent"]
    rows = [
        {
            "sample_id": sample.lower() if index % 9 == 0 else sample,
            "condition": (
                labels[index % 6]
                if index < 94
                else [None, "primary tumor", "TUMOR\t"][index % 3]
            ),
            "tissue": (
                ["pancreas", " LIVER", "Lung"][index % 3]
                if index % 17
                else [None, ""][index % 2]
            ),
            "platform_id": f"GPL{index // 50}" if index % 13 else None,
            "geo_accession": f"GSE{index // 20}" if index % 19 else None,
        }
        for index, sample in enumerate(SAMPLES[:98])
    ]
    conflicting_rows = [
        rows[2] | {"condition": "normal"},
        rows[3] | {"geo_accession": "GSE4", "tissue": "skin"},
    ]
    return [
        *rows,
        *rows[:5],
        *conflicting_rows,
        {"condition": "TUMOR"},
        {"sample_id": "GSM900", "condition": "normal"},
    ]


def _make_expression_loads(rng: np.random.Generator) -> list[dict]:
    """Generate expression_loads rows with known effects.

    Genes 0-4 are upregulated in tumours, 5-9 are downregulated and 10-14 are co-expressed. Genes 15-17 are
    tissue-specific and 18-21 have a batch effect by series. Gene 22 is constant, 23 is mostly unexpressed,
    24 has many ties and 25 has outliers. Sample 40 is noise; samples 60-62 are duplicates.
    """
    sample_idx = np.arange(len(SAMPLES))[:, None]
    levels = rng.uniform(3, 8, len(GENES)) + rng.normal(
        0, 0.5, (len(SAMPLES), len(GENES))
    )
    levels[:, :10] += (sample_idx % 2 == 0) * np.array(
        [0.7, 1.2, 1.5, 2.5, 3, -0.3, -0.7, -1.2, -1.5, -2.5]
    )
    levels[:, 10:15] += rng.normal(0, 1.5, sample_idx.shape) * np.array(
        [1, 1, 1, -1, -1]
    )
    levels[:, 15:18] += 3 * (sample_idx % 3 == np.arange(3))
    levels[:, 18:22] += 0.4 * (sample_idx // 20)
    levels[:, 23] *= sample_idx[:, 0] % 10 == 0
    levels[:, 24] = rng.integers(0, 3, len(SAMPLES)) / 2
    levels[[7, 8, 9], 25] += [30, 12, 5]
    levels[40] = rng.uniform(0, 9, len(GENES))
    levels[:, 22] = 0.1
    present = rng.random(levels.shape) < 0.9
    levels[60:63], present[60:63] = levels[60], present[60]

    rows = [
        make_load_row(
            GENES[gene],
            SAMPLES[sample],
            2 ** max(levels[sample, gene], 0) - 1,
            day=17 * (int(sample) // 10),
        )
        for sample, gene in zip(*present.nonzero())
    ]
    updates = [row | {"tpm": row["tpm"] + 1} for row in rows[:150]]
    return [
        *rows,
        *rows[:40],
        *(
            row
            | {
                "loaded_at": _START_TIME + timedelta(80),
                "arrived_at": _START_TIME + timedelta(81),
            }
            for row in updates[:45]
        ),
        *(
            row
            | {
                "loaded_at": _START_TIME + timedelta(20),
                "arrived_at": _START_TIME + timedelta(90),
            }
            for row in updates[30:60]
        ),
        *(
            row
            | {
                "loaded_at": _START_TIME + timedelta(51),
                "arrived_at": _START_TIME + timedelta(60),
            }
            for row in updates[60:80]
        ),
        *(
            row | {"loaded_at": None, "arrived_at": _START_TIME + timedelta(70)}
            for row in updates[80:100]
        ),
        *(
            row | {"qc_pass": False, "qc_fail_reason": " SHALLOW "}
            for row in updates[100:125]
        ),
        *(
            row | {"gene_id": f" {row['gene_id'].lower()} ", "qc_pass": None}
            for row in updates[125:]
        ),
        *(
            make_load_row("KRAS", "GSM050", 5, day=170) | {key: invalid}
            for key in ("tpm", "raw_count")
            for invalid in INVALID_NUMBERS
        ),
        *(
            make_load_row("ODD", sample, 5) | {"log2_tpm_plus1": invalid}
            for sample, invalid in zip(SAMPLES, INVALID_NUMBERS)
        ),
        make_load_row(None, "GSM000", 5),
        make_load_row("KRAS", None, 5),
        make_load_row("BROKEN", "GSM800", -5),
        make_load_row("FAILED", "GSM801", 5) | {"qc_pass": False},
        make_load_row("LONELY", "GSM802", 1e6) | {"loaded_at": None},
        make_load_row("KRAS", "GSM803", -0.0),
    ]


def make_load_row(
    gene_id: str | None, sample_id: str | None, tpm: float, day: int = 0
) -> dict:
    """Build an expression_loads row that passes QC, timestamped on the given day."""
    return {
        "gene_id": gene_id,
        "sample_id": sample_id,
        "raw_count": float(round(tpm)),
        "tpm": tpm,
        "log2_tpm_plus1": math.log2(abs(tpm) + 1),
        "qc_pass": True,
        "qc_fail_reason": "",
        "loaded_at": _START_TIME + timedelta(day),
        "arrived_at": _START_TIME + timedelta(day, minutes=5),
        "load_id": day,
    }


def _make_read_counts(rng: np.random.Generator) -> list[tuple]:
    def make_run_rows(
        sample: str | None, run_id: int, counts, genes=GENES
    ) -> list[tuple]:
        timestamp = _START_TIME + timedelta(days=3.5 * run_id) if run_id % 11 else None
        return [
            (gene, sample, count, timestamp, run_id)
            for gene, count in zip(genes, counts)
        ]

    mean_counts = rng.lognormal(2, 2.5, len(GENES))
    depths = [1, 3, 0.02, 5_000]
    libraries = [
        rng.poisson(mean_counts * depths[index % 4]).astype(float)
        for index in range(20)
    ]
    return [
        *(
            row
            for index, counts in enumerate(libraries)
            for row in make_run_rows(SAMPLES[index], index, counts)
        ),
        *(
            row
            for index in range(20, 34)
            for row in make_run_rows(
                "GSM099", index, rng.poisson(mean_counts).astype(float)
            )
        ),
        *make_run_rows(" gsm001 ", 1, libraries[1] / 2),
        *make_run_rows("GSM070", 35, libraries[0]) * 2,
        *make_run_rows("gsm071", 36, libraries[0]),
        *make_run_rows("GSM072", 37, [*libraries[0], 1.0], [*GENES, "EXTRA"]),
        *make_run_rows("GSM073", 38, [0.0] * 5),
        *make_run_rows("GSM074", 39, [0.25, 0.25, -0.0]),
        *make_run_rows("GSM074", 40, [4.0], ["---"]),
        *make_run_rows("GSM075", 41, INVALID_NUMBERS),
        *make_run_rows("GSM002", 2, [7.0, 7.0, 7.0], [None, " MT-ND1", "mt-co1"]),
        *make_run_rows(None, 42, [1.0]),
    ]


def _make_count_matrix(rng: np.random.Generator) -> pa.Table:
    genes = [*GENES, None, " kras", "mt-co1", "ENSG7", "KRAS"]
    integer_counts = rng.poisson(20, len(genes) - 2).tolist()
    return pa.table(
        {
            "gsm001": [None, -3, *integer_counts],
            "gene_id": genes,
            "feature_note": pa.nulls(len(genes), pa.string()),
            "GSM000": [
                *INVALID_NUMBERS,
                *rng.uniform(0, 9, len(genes) - len(INVALID_NUMBERS)),
            ],
            "Gsm002": [0] * len(genes),
            "gsm003": pa.nulls(len(genes), pa.int64()),
        }
    )
