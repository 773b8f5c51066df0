"""Sparse multinomial logistic regression over hashed text features, trained with FTRL-Proximal.

Examples are hash-partitioned into shards. Each shard is trained in its own task, and Spark averages
the optimiser states. See McMahan et al. (2013) for the update rule and Mann et al. (2009) for the averaging.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.joins import broadcast_if_small
from riskframe.sources.tables import stage

# Limit on buckets * classes, since the model is shipped to the executors with every job that uses it.
MAX_WEIGHTS = 2**24
_LEVELS_PER_HALVING = 16

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-weight learning rates and the elastic-net penalties ``l1`` and ``l2``."""

    rate: float = 0.5
    smoothing: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3
    shards: int = 8

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and squared gradient sums ``n``; 0 where ``|z| <= l1``."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def learn(
        self,
        examples: Sequence[tuple[SparseVector, np.ndarray]],
        shape: tuple[int, int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train for ``epochs`` passes over (vector, class probabilities) pairs and return the FTRL state ``(z, n)``."""
        z = np.zeros(shape, np.float32)
        n = np.zeros(shape, np.float32)
        for (buckets, values), target in itertools.chain.from_iterable(
            itertools.repeat(examples, self.epochs)
        ):
            prev_z = z.take(buckets, axis=0)
            prev_n = n.take(buckets, axis=0)
            weights = self.weights(prev_z, prev_n)
            gradient = np.outer(values, softmax(values @ weights) - target)
            new_n = prev_n + gradient * gradient
            z[buckets] = (
                prev_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(prev_n)) / self.rate * weights
            )
            n[buckets] = new_n
        return z, n


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def compute_logits(vector: SparseVector, weights: np.ndarray) -> np.ndarray:
    buckets, values = vector
    return (values @ weights.take(buckets, axis=0)).astype(np.float64)


def sample_texts(df: DataFrame, limit: int) -> DataFrame:
    """Stage a sample of at most ``limit`` distinct ``text`` values per non-null ``stratum``, with a hash ``key``.

    Texts with the smallest keys are selected, so the sample is independent of row order and partitioning.
    The cutoff comes from a log-scale histogram of the keys, so texts are not shuffled before sampling.
    """
    key = F.shiftrightunsigned(F.xxhash64("text"), 1)
    level = F.floor(F.log2(F.col("key") + 1.0) * _LEVELS_PER_HALVING)
    keyed = df.select("stratum", "text", key.alias("key")).withColumn("level", level)
    histogram = keyed.groupBy("stratum", "level").agg(
        F.count_distinct("key").alias("texts")
    )
    running_total = F.sum("texts").over(Window.partitionBy("stratum").orderBy("level"))
    levels = (
        histogram.withColumn("so_far", running_total)
        .filter(F.col("so_far") <= limit)
        .select("stratum", "level")
    )
    sampled = keyed.join(broadcast_if_small(levels), ["stratum", "level"], "left_semi")
    return stage(sampled.drop("level").dropDuplicates(["stratum", "key"]))


def fit_softmax(
    examples: DataFrame,
    vectorizer: Callable[[str], SparseVector],
    shape: tuple[int, int],
    learner: Ftrl,
) -> np.ndarray:
    """Fit a (buckets, classes) weight matrix on a bounded table of ``key``, ``text`` and ``target`` probabilities."""
    if shape[0] * shape[1] > MAX_WEIGHTS:
        raise ValueError(
            f"{shape[1]} classes of {shape[0]} buckets are over {MAX_WEIGHTS} weights; use fewer bits"
        )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (key.as_py(), target.as_py(), vectorizer(text.as_py()))
            for batch in batches
            for key, text, target in zip(batch["key"], batch["text"], batch["target"])
        ]
        rows.sort(key=lambda row: row[:2])
        z, n = learner.learn(
            [(vector, np.float32(target)) for _, target, vector in rows], shape
        )
        nonzero = np.flatnonzero(n)
        yield pa.record_batch(
            {
                "place": nonzero,
                "pull": z.ravel()[nonzero],
                "squares": n.ravel()[nonzero],
            }
        )

    sharded = examples.select(
        "key", "text", "target", F.pmod("key", F.lit(learner.shards)).alias("shard")
    )
    states = sharded.groupBy("shard").applyInArrow(
        train_shard, "place long, pull float, squares float"
    )
    mean_state = states.groupBy("place").agg(
        *((F.sum(name) / learner.shards).alias(name) for name in ("pull", "squares"))
    )
    flat_indices, z, n = (column.to_numpy() for column in mean_state.toArrow().columns)
    weights = np.zeros(shape, np.float32)
    weights.flat[flat_indices] = learner.weights(z, n)
    return weights
