"""Tests for the sparse encoding that tasks use to send histograms, using synthetic counts."""

import numpy as np

from staycast.models.tree_growth import (
    NUM_BINS,
    CANCELED_COUNT_SCALE,
    add_packed_counts,
    packed_counts,
)


def test_packs_only_nonzero_cells_and_sums_exactly():
    rng = np.random.default_rng(0)
    shape = (7, 100 * NUM_BINS)
    total = np.zeros(shape, complex)
    expected = np.zeros(shape, complex)
    for density, upper_bound in ((0, 9), (0.1, 200), (0.1, 70_000)):
        n = rng.integers(1, upper_bound, shape) * (rng.random(shape) < density)
        canceled = rng.integers(0, n + 1)
        nonzero_bitmap, counts = packed_counts(n + canceled * CANCELED_COUNT_SCALE)
        assert (
            counts.shape == (2, np.count_nonzero(n))
            and nonzero_bitmap.nbytes == n.size / 8
        )
        add_packed_counts(total.ravel(), nonzero_bitmap, counts)
        expected += n + 1j * canceled
    assert np.array_equal(total, expected)
