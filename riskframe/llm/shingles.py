"""Hashed word n-gram (shingle) sets and their exact Jaccard similarities within a block of bounded size."""

from collections.abc import Sequence

import numpy as np
import xxhash

from riskframe.llm.texts import word_hashes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Shingles per matrix multiplication. This limit also keeps each product's counts exact in float32.
_COLUMNS_PER_CHUNK = 2048


def shingle_set(text: str, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. Text under ``shingle_size`` words has one shingle; blank text has none."""
    hashes = word_hashes(text)
    num_shingles = max(len(hashes) - shingle_size + 1, min(len(hashes), 1))
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(min(shingle_size, len(hashes))):
        shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + hashes[
            offset : offset + num_shingles
        ]
    shingles.sort()
    return shingles[np.diff(shingles, prepend=~shingles[:1]) != 0].view(np.int64)


def set_digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def jaccard_similarities(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Compute pairwise Jaccard similarities between the non-empty sets in ``left`` and ``right``.

    If ``right`` is omitted, ``left`` is compared with itself and only the entries above the diagonal are
    filled. Intersection sizes are products of indicator matrices over the shingles that occur at least twice.
    """
    sets = [*left, *(right or ())]
    sizes = np.array([len(members) for members in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.insert(is_duplicate, 0, False)
    equals_next = np.append(is_duplicate, False)
    set_ids = set_ids[equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1

    left_rows = slice(len(left))
    right_rows = slice(len(left) if right else 0, None)
    intersections = np.zeros((len(left), len(right or left)))
    chunk_bounds = np.flatnonzero(np.diff(columns // _COLUMNS_PER_CHUNK)) + 1
    for chunk_set_ids, chunk_columns in zip(
        np.split(set_ids, chunk_bounds),
        np.split(columns % _COLUMNS_PER_CHUNK, chunk_bounds),
    ):
        indicators = np.zeros((len(sets), chunk_columns.max(initial=0) + 1), np.float32)
        indicators[chunk_set_ids, chunk_columns] = 1
        intersections += indicators[left_rows] @ indicators[right_rows].T
    jaccard = intersections / (
        sizes[left_rows, None] + sizes[right_rows] - intersections
    )
    return jaccard if right else np.triu(jaccard, 1)
