"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) implemented with sorted tables.

Each tree assigns a set a *label* of eight one-byte MinHash digits. A tree's sorted labels represent its
prefix trie: the sets under a node form a contiguous range. Two sets with Jaccard similarity ``s`` share
a prefix of ``d`` digits with probability at least ``s**d``.

The search starts at the leaves and shortens the matched prefix one tree at a time, until a pair
at the threshold shares a node with the target probability. It greedily picks the tree that adds
the fewest candidate pairs in this corpus. Trees skewed by a frequently repeated passage therefore
keep long prefixes, while less skewed trees provide the remaining recall.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import lookup_join
from riskframe.sources.tables import stage, staged_row_count

DIGITS = 8
# Shorter prefixes would collide by chance in a corpus of billions of documents.
MIN_DEPTH = 5
# Multiplier on the number of trees needed to reach the target recall with every tree at MIN_DEPTH.
_TREE_COUNT_FACTOR = 4 / 3
_SHINGLE_BATCH_SIZE = 512
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LshForest:
    """Finds set pairs at similarity ``threshold`` with probability ``recall``; more similar ones have higher recall."""

    def __init__(self, threshold: float, recall: float, seed: int = 0):
        if not 0 < threshold <= 1 or not 0 < recall < 1:
            raise ValueError("The threshold lies in (0, 1] and the recall in (0, 1)")
        self.threshold, self.recall = threshold, recall
        self.trees = math.ceil(
            _TREE_COUNT_FACTOR * -math.log1p(-recall) / self._gain(MIN_DEPTH)
        )
        self._multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=self.trees * DIGITS, dtype=np.uint32
            )
            | 1
        )

    def _gain(self, depth: int) -> float:
        """Return the negative log probability that a tree matched to ``depth`` misses a pair at the threshold."""
        return -math.log(max(1 - self.threshold**depth, 1e-300))

    def labels(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's label in each tree as a 64-bit integer whose most significant byte is the first digit."""
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(
                min_hashes,
                (batch[:, None] * self._multipliers).min(axis=0),
                out=min_hashes,
            )
        return (
            ((min_hashes * _HASH_MULTIPLIER) >> 24)
            .astype(np.uint8)
            .view(">i8")
            .astype(np.int64)
        )

    def depths(
        self, pair_counts: Mapping[tuple[int, int], float], sets: int
    ) -> list[int]:
        """Choose the prefix length for each tree, given candidate ``pair_counts`` keyed by (tree, depth).

        Differences of less than one pair per set are ignored, so the choice is not sensitive to individual pairs.
        """
        depths = [DIGITS] * self.trees

        def marginal_cost(tree: int) -> tuple[float, int]:
            depth = depths[tree]
            added_pairs = pair_counts.get((tree, depth - 1), 0) - pair_counts.get(
                (tree, depth), 0
            )
            return (
                added_pairs
                // max(sets, 1)
                / (self._gain(depth - 1) - self._gain(depth)),
                -depth,
            )

        while sum(map(self._gain, depths)) < -math.log1p(-self.recall):
            depths[
                min(
                    (tree for tree in range(self.trees) if depths[tree] > MIN_DEPTH),
                    key=marginal_cost,
                )
            ] -= 1
        return depths


def find_shared_nodes(sets: DataFrame, forest: LshForest) -> DataFrame:
    """Return a row per ``set_id`` and shared ``node``, given a staged table of ``set_id`` and ``labels``.

    ``first`` is the node's smallest id. Pairs are never materialised, and skewed nodes are sorted across tasks.
    """
    leaves = sets.select("set_id", F.posexplode("labels").alias("tree", "label"))
    sorted_leaves = leaves.repartitionByRange(
        "tree", "label", "set_id"
    ).sortWithinPartitions("tree", "label")
    candidate_leaves = stage(
        sorted_leaves.mapInArrow(_drop_singleton_leaves, sorted_leaves.schema)
    )
    depths = forest.depths(
        _count_pairs_by_depth(candidate_leaves), staged_row_count(sets)
    )
    node_id = F.xxhash64("tree", _label_prefix(F.lit(depths)[F.col("tree")]))
    members = candidate_leaves.select("set_id", node_id.alias("node"))
    node_stats = members.groupBy("node").agg(
        F.min("set_id").alias("first"), F.count("*").alias("sets")
    )
    return stage(
        lookup_join(
            members,
            node_stats.filter(F.col("sets") > 1).drop("sets"),
            ["node"],
            "set_id",
            "inner",
        )
    )


def _label_prefix(depth: Column) -> Column:
    return F.call_function("shiftright", F.col("label"), 8 * (DIGITS - depth))


def _drop_singleton_leaves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop sorted leaves whose ``MIN_DEPTH`` prefix matches neither neighbour. Rows at batch boundaries are kept."""
    for batch in filter(len, batches):
        prefixes = batch["label"].to_numpy() >> 8 * (DIGITS - MIN_DEPTH)
        same_prefix = prefixes[1:] == prefixes[:-1]
        yield batch.filter(
            np.insert(same_prefix, 0, True) | np.append(same_prefix, True)
        )


def _count_pairs_by_depth(leaves: DataFrame) -> dict[tuple[int, int], float]:
    with_depth = leaves.withColumn(
        "depth", F.explode(F.sequence(F.lit(MIN_DEPTH), F.lit(DIGITS)))
    )
    node_sizes = with_depth.groupBy("tree", "depth", _label_prefix(F.col("depth"))).agg(
        F.count("*").cast("double").alias("sets")
    )
    pair_counts = node_sizes.groupBy("tree", "depth").agg(
        F.sum(F.col("sets") * (F.col("sets") - 1) / 2)
    )
    return {(tree, depth): count for tree, depth, count in pair_counts.collect()}
