"""Tests for multiplying the profile matrix by a factor, using synthetic data."""

import numpy as np

from tallyseq.models import profiles
from tallyseq.scaling.factors import Factor
from tests.support import frame


def test_large_product_is_aggregated_before_collect(spark, monkeypatch):
    monkeypatch.setattr(profiles, "SAMPLES_PER_BLOCK", 2)
    rng = np.random.default_rng(0)
    cells = rng.normal(size=(12, 600))
    weights = rng.normal(size=(12, 256))
    rows = [
        (f"G{gene:03d}", f"S{sample:02d}", cell)
        for (sample, gene), cell in np.ndenumerate(cells)
    ]
    matrix = profiles.ProfileMatrix(
        frame(spark, rows, "gene_id string, sample_id string, cell double")
    )
    matrix.tiles = matrix.tiles.repartition(6)
    collected_row_counts = []
    original_sum = profiles._added_up

    def spy_on_sum(parts, axis, width):
        collected_row_counts.append(parts.count())
        return original_sum(parts, axis, width)

    monkeypatch.setattr(profiles, "_added_up", spy_on_sum)
    product = matrix.times(Factor(matrix.samples, 256, weights))
    assert collected_row_counts == [matrix.genes.n_blocks]
    np.testing.assert_allclose(product.rows, cells.T @ weights, atol=1e-12)
