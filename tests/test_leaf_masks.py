import dataclasses

import numpy as np

from riskframe.config import NUMERIC_INPUTS
from riskframe.ml.leaves import UNCALIBRATED, Condition, Leaf
from riskframe.ml.tree_model import TreeModel
from tests.test_scoring_and_attribution import build_edge_case_model


def generate_bins_and_permutations(
    masks, num_rows: int, num_permutations: int
) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    rng = np.random.default_rng(0)
    bins = np.array(
        [
            rng.integers(len(thresholds) + 2, size=num_rows + num_permutations)
            for thresholds in masks.cuts
        ]
    )
    return (
        bins[:, :num_rows],
        bins[:, num_rows:],
        [rng.permutation(len(bins)).tolist() for _ in range(num_permutations)],
    )


def test_contributions_match_brute_force_permutation_scoring():
    masks = build_edge_case_model().masks
    bins, baselines, permutations = generate_bins_and_permutations(masks, 60, 130)
    expected = np.zeros(bins.T.shape)
    for baseline, permutation in zip(baselines.T, permutations):
        current_bins = baseline[:, None].repeat(bins.shape[1], axis=1)
        for feature_idx in permutation:
            previous_scores = masks.scores(current_bins)
            current_bins[feature_idx] = bins[feature_idx]
            expected[:, feature_idx] += (
                masks.scores(current_bins) - previous_scores
            ) / len(permutations)
    np.testing.assert_allclose(
        masks.contributions(bins, baselines, permutations), expected, rtol=0, atol=1e-12
    )


def test_contributions_deduplicate_equivalent_rows_per_tree():
    lookup_sizes = []

    class LookupCountingArray(np.ndarray):
        def take(self, indices, **kwargs):
            lookup_sizes.append(indices.size)
            return np.asarray(self).take(indices, **kwargs)

    stump_leaves = [
        Leaf(0, tree_id, (Condition(name, op, 0.5, None, op == ">"),), value)
        for tree_id, name in enumerate(NUMERIC_INPUTS)
        for op, value in (("<=", 0.2), (">", 0.9))
    ]
    masks = TreeModel(stump_leaves, {0: UNCALIBRATED}).masks
    dataclasses.replace(
        masks, values=masks.values.view(LookupCountingArray)
    ).contributions(*generate_bins_and_permutations(masks, 1_000, 10))
    num_trees = len(NUMERIC_INPUTS)
    patterns_per_tree = 2
    num_permutations = 10
    num_steps = len(NUMERIC_INPUTS) + 1
    assert (
        0
        < sum(lookup_sizes)
        <= num_trees * patterns_per_tree * num_permutations * num_steps
    )
