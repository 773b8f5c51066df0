"""Bitmask-based tree evaluation on an Arrow batch, following QuickScorer (Lucchese et al., 2015).

Each leaf is one bit. Feature values are binned by the model's split thresholds, and a lookup table maps
each bin to a mask of reachable leaves. The active leaves are the bitwise AND of the masks of all features.
"""

import itertools
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship this module's code with the task closure, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of scores computed at a time, chosen so the arrays fit in the CPU cache.
_SCORES_PER_SLICE = 2**13
# Approximate number of permutation steps per slice of rows. Rows in a slice share the work on each tree.
_STEPS_PER_SLICE = 2**21
# Batch sizes within a slice, which bound memory use and keep the running sums in the CPU cache.
_WALKS_AT_ONCE = 128
_WORDS_AT_ONCE = 10
_ROWS_AT_ONCE = 16


@dataclass(frozen=True)
class LeafMasks:
    cuts: list
    """Ascending thresholds or categories per feature. Two extra bins follow: overflow or unseen, then missing."""
    allowed: list[np.ndarray]
    """One (words, bins) array per feature, holding the mask of reachable leaves for each bin."""
    leaves: np.ndarray
    """A (words, 1) mask with every leaf's bit set."""
    values: np.ndarray
    """A (words, bits) array of leaf values, padded with a column of zeros for words with no active leaf."""
    members: list[tuple[slice, Callable[[np.ndarray], np.ndarray]]]
    """The slice of mask words and the calibration function for each ensemble member."""

    def bins(self, columns: list[pa.Array], num_rows: int) -> np.ndarray:
        """Return the bin indices as a (features, rows) array."""
        bins = np.empty((len(self.cuts), num_rows), dtype=np.int32)
        for feature_idx, (cuts, column) in enumerate(zip(self.cuts, columns)):
            if isinstance(cuts, np.ndarray):
                bin_idx = np.searchsorted(
                    cuts,
                    column.cast(pa.float64(), safe=False).to_numpy(
                        zero_copy_only=False
                    ),
                )
            else:
                bin_idx = (
                    pc.index_in(column, pa.array(cuts, column.type))
                    .fill_null(len(cuts))
                    .to_numpy()
                )
            is_missing = column.is_null(nan_is_null=True).to_numpy(zero_copy_only=False)
            bins[feature_idx] = np.where(is_missing, len(cuts) + 1, bin_idx)
        return bins

    def scores(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's mean calibrated score across members, or NaN if no member has an active leaf."""
        return self._per_distinct_row(
            bins, _SCORES_PER_SLICE, lambda batch: self._score(self._applying(batch))
        )

    def contributions(
        self, bins: np.ndarray, baselines: np.ndarray, permutations: list[list[int]]
    ) -> np.ndarray:
        """Estimate Shapley values as a (rows, features) array of mean marginal contributions to the score.

        Permutation ``p`` starts from the bins ``baselines[:, p]`` and substitutes the row's values in the
        order ``permutations[p]``.
        """

        def compute_contributions(batch: np.ndarray) -> np.ndarray:
            deltas = np.zeros(batch.T.shape)
            for perm_slice in _make_slices(len(permutations), _WALKS_AT_ONCE):
                scores = self._walk_scores(
                    batch, baselines[:, perm_slice], np.array(permutations[perm_slice])
                )
                for permutation, step_scores in zip(
                    permutations[perm_slice], np.moveaxis(scores, 2, 0)
                ):
                    deltas[:, permutation] += np.diff(step_scores)
            return deltas / len(permutations)

        if not len(bins):
            return np.zeros(bins.T.shape)
        steps_per_row = min(len(permutations), _WALKS_AT_ONCE) * (len(bins) + 1)
        return self._per_distinct_row(
            bins, _STEPS_PER_SLICE // steps_per_row, compute_contributions
        )

    def _walk_scores(
        self, bins: np.ndarray, baselines: np.ndarray, permutations: np.ndarray
    ) -> np.ndarray:
        """Return a (rows, steps, permutations) array of the scores at each step from the baseline to the row."""
        num_rows = bins.shape[1]
        total = np.zeros((num_rows, len(bins) + 1, len(permutations)))
        active_members = 0
        blocks = _make_slices(num_rows, _ROWS_AT_ONCE)
        for words, calibrate in self.members:
            leaf_sum = np.zeros(total.shape)
            leaf_count = np.zeros((num_rows, 1, 1), dtype=np.uint32)
            for word_batch in itertools.batched(
                range(words.start, words.stop), _WORDS_AT_ONCE
            ):
                word_results = [
                    self._walk_word(word, bins, baselines, permutations)
                    for word in word_batch
                ]
                for block, (group_ids, sums, _) in itertools.product(
                    blocks, word_results
                ):
                    leaf_sum[block] += sums.take(group_ids[block], axis=0)
                for group_ids, _, counts in word_results:
                    leaf_count = leaf_count + (
                        1 if (counts == 1).all() else counts[group_ids]
                    )
            for block in blocks:
                total[block] += calibrate(
                    leaf_sum[block] / np.maximum(leaf_count[block], 1)
                ) * (leaf_count[block] > 0)
            active_members = active_members + (leaf_count > 0)
        return total / np.where(active_members > 0, active_members, np.nan)

    def _walk_word(
        self,
        word: int,
        bins: np.ndarray,
        baselines: np.ndarray,
        permutations: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return row group IDs, and the sum and count of the word's active leaves per group, step and permutation.

        A single tree has few splits, so rows fall into a few groups with identical masks. Each group is evaluated once.
        """

        def lookup_masks(bin_matrix: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    masks[word].take(feature_bins)
                    for masks, feature_bins in zip(self.allowed, bin_matrix)
                ],
                axis=1,
            )

        row_masks = lookup_masks(bins)
        mask_bytes = row_masks.view(f"V{row_masks.itemsize * len(bins)}").ravel()
        _, unique_idx, group_ids = np.unique(
            mask_bytes, return_index=True, return_inverse=True
        )
        row_masks = row_masks[unique_idx]
        active_leaves = np.full(
            (len(row_masks), len(bins) + 1, len(permutations)), self.leaves[word, 0]
        )
        for step, feature_idx in enumerate(permutations.T):
            active_leaves[:, step + 1] = active_leaves[:, step] & row_masks.take(
                feature_idx, axis=1
            )
        reversed_baseline_masks = np.take_along_axis(
            lookup_masks(baselines).T, permutations.T[::-1], axis=0
        )
        active_leaves[:, :-1] &= np.bitwise_and.accumulate(reversed_baseline_masks)[
            ::-1
        ].copy()
        sums = np.zeros(active_leaves.shape)
        counts = np.bitwise_count(active_leaves)
        for block in _make_slices(len(row_masks), _ROWS_AT_ONCE):
            remaining = active_leaves[block]
            for _ in range(counts[block].max()):
                lowest_bit = remaining & -remaining
                sums[block] += self.values[word].take(
                    np.bitwise_count(lowest_bit - 1), mode="clip"
                )
                remaining ^= lowest_bit
        return group_ids, sums, counts

    def _per_distinct_row(
        self, bins: np.ndarray, rows_per_slice: int, evaluate: Callable
    ) -> np.ndarray:
        """Evaluate each distinct column of ``bins`` once, then map the results back to the original rows."""
        row_keys = np.zeros(bins.shape[1], dtype=np.int64)
        for cuts, feature_bins in zip(self.cuts, bins):
            if row_keys.max(initial=0) >= 2**40:
                row_keys = np.unique(row_keys, return_inverse=True)[1]
            row_keys = row_keys * (len(cuts) + 2) + feature_bins
        _, unique_idx, inverse = np.unique(
            row_keys, return_index=True, return_inverse=True
        )
        slices = np.array_split(unique_idx, 1 + len(unique_idx) // rows_per_slice)
        return np.concatenate([evaluate(bins[:, row_idx]) for row_idx in slices])[
            inverse
        ]

    def _applying(self, bins: np.ndarray) -> np.ndarray:
        """Return a (words, rows) mask of the active leaves."""
        active_leaves = self.leaves.repeat(bins.shape[1], axis=1)
        for masks, feature_bins in zip(self.allowed, bins):
            active_leaves &= masks.take(feature_bins, axis=1)
        return active_leaves

    def _score(self, active_leaves: np.ndarray) -> np.ndarray:
        total, active_members = np.zeros((2, *active_leaves.shape[1:]))
        for words, calibrate in self.members:
            remaining = active_leaves[words]
            counts = np.bitwise_count(active_leaves[words])
            leaf_sum = np.zeros(total.shape)
            # Each pass adds the leaf at each word's lowest set bit. A well-formed tree has one active leaf, so one pass is enough.
            for _ in range(counts.max(initial=0)):
                lowest_bit = remaining & -remaining
                for values, bit_idx in zip(
                    self.values[words], np.bitwise_count(lowest_bit - 1)
                ):
                    leaf_sum += values.take(bit_idx, mode="clip")
                remaining = remaining ^ lowest_bit
            leaf_count = counts.sum(axis=0, dtype=np.uint32)
            total += calibrate(leaf_sum / np.maximum(leaf_count, 1)) * (leaf_count > 0)
            active_members += leaf_count > 0
        return total / np.where(active_members > 0, active_members, np.nan)


def _make_slices(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]
