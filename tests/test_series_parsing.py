"""Tests for parsing the series text format, using files small enough to verify by hand."""

import random

import pytest

from tallyseq.operators import series_tables
from tallyseq.operators.matrix import melt
from tallyseq.sources.schemas import LINES_SCHEMA
from tests.made_up import BEGIN, END, make_series_texts
from tests.support import make_arrow_table, assert_same_rows, get_expected_result, frame


def make_numbered_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


@pytest.fixture(scope="module")
def lines(spark):
    return frame(spark, make_numbered_lines(make_series_texts()), LINES_SCHEMA).filter(
        "file_name != 'GSE4'"
    )


def test_section_parsing_does_not_depend_on_block_boundaries(cramped_spark):
    rng = random.Random(3)
    template_weights = {
        BEGIN: 1,
        END: 1,
        "!Sample_title\tx": 2,
        "": 1,
        "G{0}\tGSM{0}": 8,
        "G{0}\t{0}": 8,
    }
    files = {
        f"file{file_no}": [
            template.format(i)
            for i, template in enumerate(
                rng.choices(list(template_weights), template_weights.values(), k=40)
            )
        ]
        for file_no in range(300)
    }
    cells = series_tables.parse_expression_cells(
        series_tables.extract_data_lines(
            frame(cramped_spark, make_numbered_lines(files), LINES_SCHEMA)
        )
    )
    assert_same_rows(
        cells,
        get_expected_result(
            "parse_expression",
            series_lines=make_arrow_table(make_numbered_lines(files), LINES_SCHEMA),
        ),
    )
