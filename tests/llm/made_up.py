"""Synthetic test documents built from random syllables, including duplicates, shared passages and edge cases."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, frame

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id row row_hash block digest score kept fingerprint group shared ids _id _key _salt n_kept a.b".split()

_SYLLABLES = ["ka", "to", "mi", "ré", "Su", "lo", "ße", "na", "pu", "vi", "do", "ch"]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n", "\t "]) for word in words
    ).rstrip()


def replace_every_nth_word(text: str, n: int, replacement: str = "edit") -> str:
    return " ".join(
        replacement if i % n == n - 1 else word
        for i, word in enumerate(text.split(" "))
    )


def make_edge_case_documents() -> list[Document]:
    shared_passage = generate_text(1, 70)
    duplicate_text = generate_text(2, 400)
    return [
        *((i, generate_text(100 + i, 5 + 13 * i)) for i in range(12)),
        *(
            (
                20 + i,
                f"{generate_text(200 + i, i)} {shared_passage} {generate_text(300 + i, 9)}",
            )
            for i in range(10)
        ),
        *((40 + i, duplicate_text) for i in range(14)),
        *(
            (60 + i, replace_every_nth_word(duplicate_text, 90 + 40 * i, f"edit{i}"))
            for i in range(6)
        ),
        (-5, f"{generate_text(3, 40)} between {generate_text(3, 40)}"),
        (2**40, generate_text(4, 25_000) + " " + shared_passage),
        (70, "la " * 300),
        (71, "la " * 40),
        (72, None),
        (73, ""),
        (74, " \t\n\x0b\x0c\r"),
        (75, "one"),
        (76, "ONE Two"),
        (77, "ΟΔΟΣ İstanbul 漢字 😀 é a b \x00 \x1c it's 12,345 <|endoftext|>x"),
        (78, generate_text(5, 60)),
        (78, generate_text(5, 60)),
        (79, generate_text(6, 50)),
        (79, generate_text(7, 50)),
        (None, generate_text(7, 50)),
        (None, generate_text(8, 45)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with a null ``lang`` column and extra columns that test for name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return frame(spark, rows, "doc_id long, text string").withColumns(
        {"lang": F.lit(None).cast("string"), **extra_columns}
    )


def given(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
