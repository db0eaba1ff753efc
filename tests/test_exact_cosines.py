"""Tests for exact dot products of candidate profile pairs. All profiles are synthetic."""

import itertools

import numpy as np
import pandas as pd

from tallyseq.models import neighbors
from tallyseq.models.profiles import ProfileMatrix
from tallyseq.settings import TASK_ARRAY_BYTES_KEY
from tests.support import assert_same_rows, frame, get_query_plan


def test_computes_dot_product_for_every_pair_without_a_join(session_with, monkeypatch):
    monkeypatch.setattr("tallyseq.models.profiles.SAMPLES_PER_BLOCK", 4)
    spark = session_with({TASK_ARRAY_BYTES_KEY: 500})
    profiles = np.random.default_rng(0).normal(size=(9, 11))
    profiles[0, :5] = profiles[1, 5:] = 0
    rows = [
        (f"G{gene:02d}", f"S{sample}", value)
        for (sample, gene), value in np.ndenumerate(profiles)
        if value
    ]
    matrix = ProfileMatrix(
        frame(spark, rows, "gene_id string, sample_id string, cell double"),
        genes_per_block=7,
    )
    pairs = list(itertools.combinations(range(9), 2))

    actual = neighbors._exact_cosines(
        matrix, frame(spark, pairs, "seeker long, match long")
    )
    assert "Join" not in get_query_plan(actual)
    expected = [
        (query, candidate, profiles[query] @ profiles[candidate])
        for query, candidate in pairs
    ]
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
