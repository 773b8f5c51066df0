"""Heuristic text quality labellers, and a label model that estimates their accuracy without ground truth."""

import operator
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskframe.llm.linear import softmax

GOOD, ABSTAIN, BAD = 1, 0, -1

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to a in is that it for on with as was be by this are "
    "der die das und ist zu den von mit nicht ein eine auf für sich "
    "le la les et des un une du est pour qui dans sur au "
    "el de que y en los las se del por con no una es".split()
)
_PUNCTUATION = string.punctuation.encode()
_MAX_EM_ITERATIONS = 500


class Labeller(NamedTuple):
    """Detects one ``fault`` by thresholding ``measure``; abstains between the thresholds and on short texts."""

    fault: str
    measure: Callable[[str, list[str]], float]
    good_below: float
    bad_above: float
    min_words: int = 20

    def vote(self, text: str, words: list[str]) -> int:
        if len(words) < max(self.min_words, 1):
            return ABSTAIN
        value = self.measure(text, words)
        return (
            GOOD
            if value < self.good_below
            else BAD if value > self.bad_above else ABSTAIN
        )


def _symbols_per_word(text: str, words: list[str]) -> float:
    encoded = text.encode()
    return (len(encoded) - len(encoded.translate(None, _PUNCTUATION))) / len(words)


def _non_alpha_word_ratio(_: str, words: list[str]) -> float:
    return 1 - sum(map(str.isalpha, words)) / len(words)


def _uppercase_word_ratio(_: str, words: list[str]) -> float:
    return sum(map(str.isupper, words)) / len(words)


def _top_word_ratio(_: str, words: list[str]) -> float:
    return max(Counter(words).values()) / len(words)


def _consecutive_repeat_ratio(_: str, words: list[str]) -> float:
    return sum(map(operator.eq, words, words[1:])) / len(words)


def _duplicate_bigram_ratio(_: str, words: list[str]) -> float:
    return 1 - (len(set(zip(words, words[1:]))) + 1) / len(words)


def _content_word_ratio(_: str, words: list[str]) -> float:
    return 1 - sum(map(FUNCTION_WORDS.__contains__, words)) / len(words)


LABELLERS = (
    Labeller("clutter", _symbols_per_word, 0.35, 0.5),
    Labeller("clutter", _non_alpha_word_ratio, 0.35, 0.5),
    Labeller("clutter", _uppercase_word_ratio, 0.2, 0.5, min_words=5),
    Labeller("clutter", _content_word_ratio, 0.9, 0.97),
    Labeller("repetition", _top_word_ratio, 0.2, 0.3),
    Labeller("repetition", _consecutive_repeat_ratio, 0.1, 0.3, min_words=5),
    Labeller("repetition", _duplicate_bigram_ratio, 0.4, 0.6),
)


def apply_labellers(text: str, labellers: Sequence[Labeller]) -> list[int]:
    words = text.split()
    return [labeller.vote(text, words) for labeller in labellers]


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Dawid-Skene (1979) label model: votes are conditionally independent given a text's true class.

    Class 0 is good, and each fault has its own class. With a single bad class, the labellers for
    the most common fault would outvote all others. ``shares`` holds the class priors, and ``accuracies``
    holds the probability that a non-abstaining vote is correct, per class and labeller.
    """

    shares: np.ndarray
    accuracies: np.ndarray

    def class_probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the class posteriors for each row of votes, ignoring abstentions."""
        bad_vote_probs = np.vstack([1 - self.accuracies[0], self.accuracies[1:]])
        log_likelihood = (votes == BAD) @ np.log(bad_vote_probs).T + (
            votes == GOOD
        ) @ np.log1p(-bad_vote_probs).T
        return softmax(np.log(self.shares) + log_likelihood)

    def good_probability(self, votes: np.ndarray) -> np.ndarray:
        return self.class_probabilities(votes)[..., 0]


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, faults: Sequence[str]
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns, weighted by ``counts``.

    Initialisation assumes each labeller is correct about the fault it detects, which ties each class to a fault.
    Laplace smoothing keeps every estimate strictly between 0 and 1, even for empty input.
    """
    good_votes = patterns == GOOD
    bad_votes = patterns == BAD
    has_vote = patterns != ABSTAIN
    fault_one_hot = (np.array(faults)[:, None] == np.unique(faults)).astype(np.float64)
    bad_vote_rates = (bad_votes @ fault_one_hot) / np.maximum(
        has_vote @ fault_one_hot, 1
    )
    posteriors = np.column_stack([1 - bad_vote_rates.max(axis=1), bad_vote_rates])
    posteriors /= posteriors.sum(axis=1, keepdims=True)
    for _ in range(_MAX_EM_ITERATIONS):
        weights = posteriors.T * counts
        correct_votes = np.vstack([weights[0] @ good_votes, weights[1:] @ bad_votes])
        model = LabelModel(
            (weights.sum(axis=1) + 1) / (counts.sum() + len(weights)),
            (correct_votes + 1) / (weights @ has_vote + 2),
        )
        prev_posteriors = posteriors
        posteriors = model.class_probabilities(patterns)
        if np.allclose(prev_posteriors, posteriors, rtol=0, atol=1e-10):
            break
    return model
