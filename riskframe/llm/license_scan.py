"""Detect licence texts and notices in documents, including rewrapped or lightly edited copies.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) into an inverted index that is
shipped to the executors. Each document's fingerprints are looked up in the index, and hits with similar template
start offsets form a candidate. A banded word-level Smith-Waterman alignment then determines the template's
coverage and location. The corpus is scanned once, with no shuffle.
"""

import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.license_templates import TEMPLATES, LicenseTemplate
from riskframe.llm.texts import (
    fields,
    apply_text_udf,
    find_word_bounds,
    tokenize_words,
    count_spaces_before,
)

MIN_COVERAGE = 0.75
MAX_TEMPLATE_CHARACTERS = 2 * 2**20
# Texts that share GRAM_BYTES + WINDOW_GRAMS - 1 consecutive bytes always share a fingerprint.
GRAM_BYTES = 12
WINDOW_GRAMS = 8
MAX_BAND_WORDS = 16

_MIN_FINGERPRINT_SHARE = 0.15
_MATCH, _EDIT = 2, -1
_HEAD_MIXER = np.uint64(0x9E3779B97F4A7C15)
_TAIL_MIXER = np.uint64(0xC2B2AE3D27D4EB4F)
_MATCHES_SCHEMA = "matches array<struct<start: bigint, end: bigint, license: string, terms: string, coverage: double>>"


class Alignment(NamedTuple):
    """An aligned document span [``first_word``, ``end_word``). Bit i of ``matched`` marks template word i as found."""

    score: int = 0
    matched: int = 0
    first_word: int = 0
    end_word: int = 0


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id`` and the licence ``matches``, ordered by position, for each row of ``docs``.

    Each match has ``start`` and exclusive ``end`` offsets in code points, the ``license``, its ``terms``,
    and ``coverage``: the fraction of template words matched in order, which is at least ``min_coverage``.
    Overlaps are resolved by highest alignment score, then highest coverage, then earliest template.
    Null or empty texts have no matches. Rows with duplicate or null ids are scanned normally.
    """
    index = TemplateIndex(templates)
    matches_col = apply_text_udf(
        lambda content: (index.matches(content, min_coverage),), _MATCHES_SCHEMA, text
    )
    return docs.select(F.col(doc_id).alias("doc_id"), fields(matches_col))


class TemplateIndex:
    """An inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                f"The templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
            )
        self._templates = list(templates)
        self._words = [tokenize_words(template.text) for template in templates]
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._fingerprint_counts = []
        for template_id, words in enumerate(self._words):
            text_bytes = b" ".join(words)
            positions, fingerprints = winnow(text_bytes)
            if not len(positions):
                raise ValueError(
                    f"The template {templates[template_id].text!r} is too short to have a fingerprint"
                )
            self._fingerprint_counts.append(len(set(fingerprints.tolist())))
            for fingerprint, template_pos in zip(
                fingerprints.tolist(), count_spaces_before(text_bytes, positions)
            ):
                self._postings[fingerprint].append((template_id, template_pos))
        self._keys = np.array(sorted(self._postings), np.uint32)

    def matches(
        self, text: str, min_coverage: float
    ) -> list[tuple[int, int, str, str, float]]:
        words = tokenize_words(text)
        candidates = []
        for template_id, offsets in self._candidates(b" ".join(words)):
            template_words = self._words[template_id]
            alignment = align(template_words, words, offsets)
            matched_words = [
                word
                for pos, word in enumerate(template_words)
                if alignment.matched >> pos & 1
            ]
            coverage = len(matched_words) / len(template_words)
            has_key_words = set(matched_words).issuperset(
                tokenize_words(self._templates[template_id].key_words)
            )
            if matched_words and coverage >= min_coverage and has_key_words:
                candidates.append((alignment, coverage, template_id))
        return self._without_overlaps(text, candidates) if candidates else []

    def _candidates(self, text_bytes: bytes) -> Iterator[tuple[int, range]]:
        """Yield a template id and alignment band for each large enough cluster of hits at similar offsets."""
        positions, fingerprints = winnow(text_bytes)
        is_hit = (
            self._keys.take(np.searchsorted(self._keys, fingerprints), mode="clip")
            == fingerprints
        )
        if not is_hit.any():
            return
        hits_by_template = defaultdict(list)
        for fingerprint, doc_pos in zip(
            fingerprints[is_hit].tolist(),
            count_spaces_before(text_bytes, positions[is_hit]),
        ):
            for template_id, template_pos in self._postings[fingerprint]:
                hits_by_template[template_id].append(
                    (doc_pos - template_pos, fingerprint)
                )
        for template_id, hits in hits_by_template.items():
            offsets, hit_fingerprints = zip(*sorted(hits))
            band_width = min(len(self._words[template_id]) // 4 + 1, MAX_BAND_WORDS)
            start = 0
            while start < len(offsets):
                end = bisect.bisect_right(offsets, offsets[start] + band_width)
                if (
                    len(set(hit_fingerprints[start:end]))
                    >= _MIN_FINGERPRINT_SHARE * self._fingerprint_counts[template_id]
                ):
                    yield template_id, range(
                        offsets[start] - band_width, offsets[end - 1] + band_width + 1
                    )
                start = end

    def _without_overlaps(
        self, text: str, candidates: list[tuple[Alignment, float, int]]
    ) -> list[tuple[int, int, str, str, float]]:
        starts, ends = find_word_bounds(text)
        is_covered = np.zeros(len(starts), bool)
        matches = []
        for (_, _, start, end), coverage, template_id in sorted(
            candidates, key=lambda c: (-c[0].score, -c[1], c[2])
        ):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                template = self._templates[template_id]
                matches.append(
                    (
                        starts[start],
                        ends[end - 1],
                        template.license,
                        template.terms,
                        coverage,
                    )
                )
        return sorted(matches)


def winnow(text_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of byte n-grams with the minimum hash in at least one sliding window."""
    if len(text_bytes) < GRAM_BYTES + WINDOW_GRAMS - 1:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    chunks = np.ndarray(len(text_bytes) - 7, "<u8", text_bytes, strides=(1,)).copy()
    tail_offset = GRAM_BYTES - 8
    hashes = (
        (chunks[:-tail_offset] * _HEAD_MIXER + chunks[tail_offset:] * _TAIL_MIXER) >> 32
    ).astype(np.uint32)
    padding = np.zeros(WINDOW_GRAMS - 1, np.uint32)
    minima = np.concatenate(
        [padding, _sliding_window_reduce(np.minimum, hashes), padding]
    )
    positions = np.flatnonzero(_sliding_window_reduce(np.maximum, minima) == hashes)
    return positions, hashes[positions]


def _sliding_window_reduce(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    window_size = 1
    while window_size < WINDOW_GRAMS:
        stride = min(window_size, WINDOW_GRAMS - window_size)
        values = reducer(values[:-stride], values[stride:])
        window_size = window_size + stride
    return values


def align(
    template_words: Sequence[bytes], doc_words: Sequence[bytes], offsets: range
) -> Alignment:
    """Return the best local alignment that pairs template word i with document word i + k, for k in ``offsets``."""
    empty_cell, best = (0, 0, 0), Alignment()
    prev_row = [empty_cell] * (len(offsets) + 1)
    for template_pos, template_word in enumerate(template_words):
        row = [empty_cell] * (len(offsets) + 1)
        for doc_pos in range(
            max(template_pos + offsets.start, 0),
            min(template_pos + offsets.stop, len(doc_words)),
        ):
            diagonal = doc_pos - template_pos - offsets.start
            score, match_mask, start = max(
                prev_row[diagonal], prev_row[diagonal + 1], row[diagonal - 1]
            )
            cell = (
                (score + _EDIT, match_mask, start) if score + _EDIT > 0 else empty_cell
            )
            if doc_words[doc_pos] == template_word:
                score, match_mask, start = prev_row[diagonal]
                cell = max(
                    cell,
                    (
                        score + _MATCH,
                        match_mask | 1 << template_pos,
                        start if score else doc_pos,
                    ),
                )
            if cell[0] > best.score:
                best = Alignment(*cell, doc_pos + 1)
            row[diagonal] = cell
        prev_row = row
    return best
