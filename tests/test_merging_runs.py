"""Tests for merging runs that exceed the per-task row limit. All counts are synthetic."""

from tallyseq.operators import runs
from tallyseq.settings import MAX_GROUP_ROWS_KEY
from tests.support import count_shuffles, frame, collect_sorted_rows

COUNTS_SCHEMA = "gene_id string, sample_id string, run_id long, raw_count double"


def test_deduplicates_and_sums_runs_in_one_shuffle(spark, session_with):
    rows = [
        (f"G{index % 7}", f"S{index % 5 // 3}", index % 3 or None, float(index % 11))
        for index in range(300)
    ]
    rows += [
        (" g1", "s0 ", 1, 99.0),
        (None, "S0", 1, 1.0),
        ("G1", "S0", 2, float("nan")),
        ("G9", "S9", 1, 0.0),
    ]
    sessions = session_with({MAX_GROUP_ROWS_KEY: 7}), spark
    actual, expected = (
        runs.merge_runs(frame(session, rows, COUNTS_SCHEMA)) for session in sessions
    )
    assert count_shuffles(actual) == 1
    assert actual.dtypes == expected.dtypes and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)
