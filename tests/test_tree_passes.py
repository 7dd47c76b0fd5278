"""Block-based tree training shares computation across trees without changing the results."""

from __future__ import annotations

from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest

from demandloom.operators import binned_trees


@pytest.mark.parametrize("n_bins", [2, 20, 64, 256])
def test_trees_with_same_splits_share_rows_but_bootstrap_independently(
    monkeypatch, n_bins
):
    monkeypatch.setattr(binned_trees, "_ROWS_PER_SLICE", 100)
    rng = np.random.default_rng(3)
    bins = rng.integers(n_bins, size=(3, 900))
    labels = rng.integers(-50, 50, 900) * 1.0
    weights = np.full(900, 2, np.float32)
    row_seeds = rng.integers(2**32, size=900, dtype=np.uint32)
    encoding = binned_trees._BinEncoding(3, (n_bins - 1).bit_length())
    block = binned_trees._RowBlock(
        encoding, encoding.encode(bins), labels, weights, row_seeds
    )
    split_features = [1, 2, 1, 1]
    split_bin = n_bins // 2 - 1
    tree_seeds = np.uint32([3, 5, 7, 9])
    trees = [
        [binned_trees._TreeLevel(*map(np.array, ([feature], [split_bin], [True])))]
        for feature in split_features
    ]

    original_node_sums = binned_trees._node_sums
    trees_per_call = []

    def spy_node_sums(block, rows, previous_levels, tree_seeds, *args):
        trees_per_call.append(len(tree_seeds))
        return original_node_sums(block, rows, previous_levels, tree_seeds, *args)

    monkeypatch.setattr(binned_trees, "_node_sums", spy_node_sums)
    histograms = dict(
        binned_trees._compute_histograms(
            [], trees, tree_seeds, [1, 1], n_bins, [0, 1, 2], [block]
        )
    )
    assert trees_per_call == [3, 1]
    for tree_index, feature in enumerate(split_features):
        sample_counts = binned_trees._POISSON_LOOKUP[
            row_seeds * tree_seeds[tree_index] >> 16
        ] * (bins[feature] > split_bin)
        row_stats = (
            sample_counts * weights,
            sample_counts * weights * labels,
            sample_counts,
        )
        expected = [
            [np.bincount(feature_bins, stat, n_bins) for feature_bins in bins]
            for stat in row_stats
        ]
        np.testing.assert_array_equal(histograms[tree_index][0], expected)


def test_bin_assignment_matches_searchsorted():
    edges = np.append(np.arange(255.0), np.finfo(float).max)
    values = np.array([-np.inf, -1, 0, 0.5, 254, 300, np.inf, np.nan])
    expected = np.searchsorted(edges[:-1], values)
    np.testing.assert_array_equal(binned_trees._assign_bins(values, edges), expected)


def test_single_scatter_add_sums_weights_and_weighted_labels_exactly(monkeypatch):
    rng = np.random.default_rng(5)
    bins = rng.integers(32, size=(4, 500))
    labels = rng.integers(-(2**20), 2**20, 500)
    weights = rng.integers(1, 2**20, 500)
    row_seeds = rng.integers(2**32, size=500).astype("u4")
    encoding = binned_trees._BinEncoding(4, 5)
    tree_seeds = np.uint32([3, 5, 7])
    block = binned_trees._RowBlock(
        encoding, encoding.encode(bins), labels * 1.0, weights * 1.0, row_seeds
    )

    add_spy = Mock(wraps=np.add)
    monkeypatch.setattr(
        binned_trees, "np", SimpleNamespace(**vars(np) | {"add": add_spy})
    )
    sums_by_tree = binned_trees._node_sums(block, None, [], tree_seeds, [1, 1], [0, 1])
    assert add_spy.at.call_count == len(tree_seeds) * len(block.codes)
    for sums, tree_seed in zip(sums_by_tree, tree_seeds, strict=True):
        bootstrap_weights = (
            weights * binned_trees._POISSON_LOOKUP[row_seeds * tree_seed >> 16]
        )
        is_in_bin = bins[:, None] == np.arange(32)[:, None]
        expected = [
            is_in_bin @ bootstrap_weights,
            is_in_bin @ (bootstrap_weights * labels),
        ]
        np.testing.assert_array_equal(sums.astype(np.int64), expected)
