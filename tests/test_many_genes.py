"""Tests for the intermediate layer with too many genes to broadcast. All rows are synthetic."""

from tallyseq.operators import genes
from tallyseq.settings import MAX_BROADCAST_BYTES_KEY
from tallyseq.sources import schemas
from tests.made_up import make_load_row
from tests.support import assert_same_rows, count_shuffles, frame, get_query_plan


def test_adds_gene_attributes_in_one_shuffle_without_a_join(spark, session_with):
    rows = [
        make_load_row(f"G{gene}", f"S{sample}", gene * sample % 5)
        for gene in range(12)
        for sample in range(4)
    ]
    rows += [
        make_load_row("MT-ONE", "S0", 3),
        make_load_row(None, "S0", 3),
        make_load_row("G1", "S9", 8) | {"qc_pass": None},
    ]
    sessions = session_with({MAX_BROADCAST_BYTES_KEY: 0}), spark
    actual, expected = (
        genes.gene_expression(frame(session, rows, schemas.RAW_LOADS_SCHEMA))
        for session in sessions
    )
    assert count_shuffles(actual) == 1 and "Join" not in get_query_plan(actual)
    assert_same_rows(actual, expected)
