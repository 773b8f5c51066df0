"""A weakly supervised quality classifier that needs no labelled data.

Heuristics vote on every document. Expectation-maximisation over the vote pattern counts estimates
each heuristic's accuracy, which gives every document a posterior probability of being high quality.
These soft labels train a linear model on hashed features, which also scores documents where the heuristics abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.linear import (
    Ftrl,
    SparseVector,
    sample_texts,
    fit_softmax,
    compute_logits,
    softmax,
)
from riskframe.llm.texts import (
    character_ngram_counts,
    fields,
    apply_text_udf,
    readable,
    word_hashes,
)
from riskframe.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    fit_label_model,
    apply_labellers,
)

MAX_EXAMPLES = 16_000
# Each labeller has three possible votes, so there are at most 3**12 vote patterns.
MAX_LABELLERS = 12

_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 3
_RECURRENCE_BUCKETS = 40
_NUM_BUCKETS = 2**_HASH_BITS + _RECURRENCE_BUCKETS + 1


@dataclass(frozen=True, eq=False)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability that the text is high quality, or 0 if it is blank."""
        return (
            float(softmax(compute_logits(_vectorize_text(text), self.weights))[1])
            if text.strip()
            else 0.0
        )


def train_quality_model(
    docs: DataFrame,
    *,
    text: str = "text",
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = MAX_EXAMPLES,
    learner: Ftrl = Ftrl(rate=1.0, epochs=5),
) -> QualityModel:
    """Estimate the labellers' accuracies over all rows, then fit the classifier on at most ``max_examples`` texts.

    Duplicate rows count towards the accuracies, but each text is sampled at most once. Null and blank texts get
    no votes and are never sampled. With no training text, the model scores every non-blank text as 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give 1 to {MAX_LABELLERS} labellers")
    votes = apply_text_udf(
        lambda content: apply_labellers(content, labellers), "array<tinyint>", text
    )
    pattern_counts = sorted(
        docs.select(votes.alias("votes")).groupBy("votes").count().collect()
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(labellers)
    )
    counts = np.array([count for _, count in pattern_counts], np.float64)
    label_model = fit_label_model(
        patterns, counts, [labeller.fault for labeller in labellers]
    )

    def compute_soft_label(content: str) -> list[float]:
        p_good = float(
            label_model.good_probability(np.array(apply_labellers(content, labellers)))
        )
        return [1 - p_good, p_good]

    texts = docs.select(F.lit("all").alias("stratum"), readable(text).alias("text"))
    sampled = sample_texts(texts.filter(F.col("text").rlike(r"(?U)\S")), max_examples)
    examples = sampled.withColumn(
        "target", apply_text_udf(compute_soft_label, "array<float>", "text")
    )
    return QualityModel(
        label_model, fit_softmax(examples, _vectorize_text, (_NUM_BUCKETS, 2), learner)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Score the full text of each row, returning ``doc_id``, ``quality_score`` and ``keep`` (score >= ``min_score``).

    Null or blank text scores 0. Identical texts get the same score, and ids may be null or duplicated.
    """

    def classify(content: str) -> tuple[float, bool]:
        score = model.score(content)
        return score, score >= min_score

    prediction = apply_text_udf(classify, "quality_score double, keep boolean", text)
    return docs.select(F.col(doc_id).alias("doc_id"), fields(prediction))


def _vectorize_text(text: str) -> SparseVector:
    """Return square-rooted relative frequencies of hashed character n-grams and word recurrence distances, plus a bias term."""
    ngram_buckets, ngram_counts = character_ngram_counts(
        text, _MAX_NGRAM_LENGTH, _HASH_BITS
    )
    recurrences = _recurrence_counts(word_hashes(text))
    frequencies = [
        counts / max(counts.sum(), 1)
        for counts in (ngram_counts, recurrences, np.ones(1))
    ]
    return np.concatenate(
        [ngram_buckets, np.arange(2**_HASH_BITS, _NUM_BUCKETS)]
    ), np.sqrt(np.concatenate(frequencies), dtype="f4")


def _recurrence_counts(hashes: np.ndarray) -> np.ndarray:
    """Count words by distance to their previous occurrence (1, 2-3, 4-7, ...). Bucket 0 counts first occurrences."""
    order = np.argsort(hashes, kind="stable")
    distances = np.diff(order)[np.diff(hashes[order]) == 0]
    counts = np.bincount(np.frexp(distances)[1], minlength=_RECURRENCE_BUCKETS)
    counts[0] = len(hashes) - len(distances)
    return counts
