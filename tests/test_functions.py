"""Edge-case tests for column expressions."""

import math
from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyseq.functions import identifiers, labels, numbers, statistics
from tests.support import frame


@pytest.fixture
def evaluate(spark):
    def apply(
        function: Callable[[str], Column], inputs: Iterable, data_type: str = "string"
    ) -> dict:
        input_df = frame(spark, [(value,) for value in inputs], f"given {data_type}")
        return dict(
            zip(
                inputs, (row[0] for row in input_df.select(function("given")).collect())
            )
        )

    return apply


def test_parse_number_accepts_only_finite_ascii_decimals(evaluate):
    accepted = {
        "7": 7,
        "007": 7,
        "-1": -1,
        "+.5": 0.5,
        "20.": 20,
        "1.5E2": 150,
        '" 7"': 7,
        "1" + "0" * 30: 1e30,
    }
    rejected = [
        "",
        "NaN",
        "Inf",
        "1d",
        "1f",
        "1,5",
        "0x10",
        "1e",
        ".",
        "1e999",
        "٣",
        "7\n",
        "7\x0b",
        "1 2",
        None,
    ]
    expected = accepted | dict.fromkeys(rejected)
    assert evaluate(numbers.parse_number, expected) == expected


def test_measurements_are_finite_and_non_negative(evaluate):
    expected = {
        0.0: True,
        1e308: True,
        -1e-9: False,
        math.nan: False,
        math.inf: False,
        None: False,
    }
    assert evaluate(numbers.is_measurement, expected, "double") == expected


def test_clean_id_uppercases_and_trims_only_spaces(evaluate):
    expected = {
        " gsm1 ": "GSM1",
        "\tgsm1": "\tGSM1",
        "a b": "A B",
        "éß": "ÉSS",
        "  ": "",
        None: None,
    }
    assert evaluate(identifiers.clean_id, expected) == expected


def test_mitochondrial_prefix_match_is_case_insensitive_and_does_not_trim(evaluate):
    expected = {
        "MT-ND1": True,
        "mt-co1": True,
        " MT-ND1": False,
        "MTOR": False,
        "XMT-1": False,
        None: None,
    }
    assert evaluate(identifiers.is_mitochondrial, expected) == expected


def test_archive_path_groups_series_by_thousands(evaluate):
    expected = {
        "GSE123456": "GSE123nnn/GSE123456/matrix/GSE123456_series_matrix.txt.gz",
        "GSE07": "GSEnnn/GSE07/matrix/GSE07_series_matrix.txt.gz",
        **dict.fromkeys(["GSE", "GSE1x", "GSE1\n", "gse1", ""]),
    }
    assert evaluate(identifiers.archive_path, expected) == expected


def test_curated_labels_require_a_full_match(evaluate):
    expected = {
        " pdac": "TUMOR",
        "Healthy": "NORMAL",
        **dict.fromkeys(["primary tumor", "malignant", None], "UNKNOWN"),
    }
    assert evaluate(labels.curated_condition, expected) == expected


@pytest.mark.parametrize(
    ("function", "wanted"),
    [
        (
            labels.expression_class,
            {
                100.0: "HIGH",
                99.9: "MEDIUM",
                10.0: "MEDIUM",
                1.0: "LOW",
                0.9: "VERY_LOW",
            },
        ),
        (
            labels.change_direction,
            {0.51: "UP", 0.5: "UNCHANGED", -0.5: "UNCHANGED", -0.51: "DOWN"},
        ),
        (
            labels.change_bucket,
            {-2.0: "STRONG (≥4x)", 1.0: "MODERATE (≥2x)", -0.99: "WEAK (<2x)"},
        ),
        (labels.is_listed_change, {0.1: False, -0.1: False, -0.11: True, None: None}),
    ],
)
def test_label_thresholds(evaluate, function, wanted):
    assert evaluate(function, wanted, "double") == wanted


def test_student_p_value_matches_closed_form_for_one_degree_of_freedom(evaluate):
    expected = {t: 2 / math.pi * math.atan2(1, abs(t)) for t in (0.0, -0.5, 3.0, 1e9)}
    assert evaluate(
        lambda t: statistics.student_p_value(t, F.lit(1)), expected, "double"
    ) == pytest.approx(expected)


def test_underflowing_p_values_are_clamped_to_minimum(evaluate):
    assert evaluate(
        lambda t: statistics.student_p_value(t, F.lit(900)), [1e3], "double"
    ) == {1e3: 1e-300}
