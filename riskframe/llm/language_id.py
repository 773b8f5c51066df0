"""Language identification using TF-IDF character n-grams, a sparse softmax model and temperature scaling."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.linear import (
    MAX_WEIGHTS,
    Ftrl,
    SparseVector,
    sample_texts,
    fit_softmax,
    compute_logits,
    softmax,
)
from riskframe.llm.texts import character_ngram_counts, fields, apply_text_udf, readable
from riskframe.sources.tables import collect_at_most

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
HASH_BITS = 18
MAX_EXAMPLES_PER_LANGUAGE = 4_000
MIN_SCORE = 0.5
# One in this many sampled texts is held out from training to calibrate the temperature.
_CALIBRATION_STEP = 5


@dataclass(frozen=True, eq=False)
class TfIdf:
    """Converts text to an L2-normalised TF-IDF vector with log-scaled n-gram counts."""

    longest_ngram: int
    bits: int
    idf: np.ndarray

    def __call__(self, text: str) -> SparseVector:
        buckets, counts = _ngram_counts(text, self.longest_ngram, self.bits)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(buckets)
        return buckets, values / np.sqrt(values @ values)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    languages: tuple[str, ...]
    vector_of: TfIdf
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability. Ties go to the first in sort order."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        probabilities = softmax(
            compute_logits(self.vector_of(text), self.weights) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    max_examples_per_language: int = MAX_EXAMPLES_PER_LANGUAGE,
    longest_ngram: int = MAX_NGRAM_LENGTH,
    bits: int = HASH_BITS,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train on rows with a language label and at least one letter, reading only ``text`` and ``lang``.

    Document frequencies use all eligible rows. The classifier is fitted on at most ``max_examples_per_language``
    distinct, untruncated texts per language, with a fifth held out for temperature calibration.
    If no rows are eligible, the model has no languages. At most ``2**(24 - bits)`` languages are supported.
    """
    projected = docs.select(
        F.col(lang).cast("string").alias("stratum"), readable(text).alias("text")
    )
    labelled = projected.filter(
        F.col("stratum").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    vectorizer = TfIdf(
        longest_ngram,
        bits,
        _inverse_document_frequencies(labelled, longest_ngram, bits),
    )
    sampled = sample_texts(labelled, max_examples_per_language)
    min_keys = dict(
        collect_at_most(
            sampled.groupBy("stratum").min("key"),
            MAX_WEIGHTS >> bits,
            "The list of languages",
        )
    )
    languages = tuple(sorted(min_keys))
    if not languages:
        return LanguageModel(languages, vectorizer, np.zeros((2**bits, 0), np.float32))

    target = F.array(
        *((F.col("stratum") == language).cast("float") for language in languages)
    )
    examples = sampled.withColumn("target", target)
    is_holdout = (F.col("key") % _CALIBRATION_STEP == 0) & ~F.col("key").isin(
        list(min_keys.values())
    )
    weights = fit_softmax(
        examples.filter(~is_holdout), vectorizer, (2**bits, len(languages)), learner
    )
    logits = apply_text_udf(
        lambda content: compute_logits(vectorizer(content), weights),
        "array<double>",
        "text",
    )
    holdout_rows = (
        examples.filter(is_holdout)
        .select("key", "target", logits.alias("logits"))
        .collect()
    )
    holdout_rows.sort()
    temperature = fit_temperature(
        *(
            np.array([row[name] for row in holdout_rows])
            for name in ("logits", "target")
        )
    )
    return LanguageModel(languages, vectorizer, weights, temperature)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ids may be null or duplicated.
    """
    prediction = apply_text_udf(model.predict, "lang_pred string, score double", text)
    return docs.select(F.col(doc_id).alias("doc_id"), fields(prediction))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = MIN_SCORE,
    languages: frozenset[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (any by default) and scores at least ``min_score``.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """

    def should_keep(content: str) -> bool:
        language, score = model.predict(content)
        is_match = score >= min_score and (languages is None or language in languages)
        return _has_letter(content) and (is_match or not model.languages)

    return docs.filter(apply_text_udf(should_keep, "boolean", text))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature in [0.01, 100] that minimises log loss, or 1 if there are no examples.

    Targets use add-one smoothing; otherwise a model with no errors would drive the temperature towards zero.
    The loss is convex in the inverse temperature, so the minimum is found by bisection on its gradient.
    """
    if not len(logits):
        return 1.0
    n_examples, n_classes = logits.shape
    smoothed_targets = (targets * n_examples + 1) / (n_examples + n_classes)
    low, high = 0.01, 100.0
    while high / low > 1 + 1e-9:
        mid = (low * high) ** 0.5
        is_overconfident = (
            (softmax(logits / mid) - smoothed_targets) * logits
        ).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _ngram_counts(text: str, longest_ngram: int, bits: int) -> SparseVector:
    return character_ngram_counts(
        f" {text.lower()} ".replace("\n", " "), longest_ngram, bits
    )


def _inverse_document_frequencies(
    docs: DataFrame, longest_ngram: int, bits: int
) -> np.ndarray:
    """Compute each bucket's smoothed IDF from per-partition counts. An extra last bucket holds the document total."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bits + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for text in batch["text"]:
                np.add.at(
                    counts, _ngram_counts(text.as_py(), longest_ngram, bits)[0], 1
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "texts": counts[nonzero_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, texts long"
    )
    buckets, doc_counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("bucket").sum("texts").toArrow().columns
    )
    frequencies = np.bincount(buckets, doc_counts, minlength=2**bits + 1)
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )
