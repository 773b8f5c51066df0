"""Arrow UDF wrappers and the text tokenization and hashing helpers shared by the operators."""

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SPACE = ord(" ")

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_FOLDED = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
_IN_WORD = np.frombuffer(_FOLDED, np.uint8) != SPACE
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SLICE_CHARACTERS = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB unless the session already sets a limit. Results are unaffected.

    Each batch is copied several times off-heap, and texts are processed one at a time anyway.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def apply_value_udf(
    func: Callable[[Any], Any], return_type: str, column: Column | str
) -> Column:
    """Apply ``func`` to each value of ``column``. Values arrive in Arrow batches and are converted one at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return F.arrow_udf(apply, spark_type)(column)


def apply_text_udf(func: Callable[[str], Any], return_type: str, text: str) -> Column:
    """Apply ``func`` to each full text in the ``text`` column, after sanitizing it with ``readable``."""
    return apply_value_udf(func, return_type, readable(text))


def readable(text: str) -> Column:
    """Cast the column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text).cast("string"), F.lit("")))


def fields(struct: Column) -> Column:
    """Expand a struct into columns. The struct is evaluated once, regardless of how its fields are used downstream."""
    return F.inline(F.array(struct))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def tokenize_words(text: str) -> list[bytes]:
    """Split text into UTF-8 encoded runs of digits, ASCII letters and non-ASCII characters, lowercasing A-Z."""
    return text.encode().translate(_FOLDED).split()


def find_word_bounds(text: str) -> tuple[list[int], list[int]]:
    """Return the start and end offsets in ``text`` of each ``tokenize_words`` word, in code points (end exclusive)."""
    in_word = _IN_WORD[np.minimum(code_points(text), 0x80)]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2].tolist(), boundaries[1::2].tolist()


def count_spaces_before(
    line: bytes, positions: Sequence[int] | np.ndarray
) -> list[int]:
    """Count the spaces in ``line`` before each position. This maps offsets in space-joined words to word indices."""
    return np.searchsorted(
        np.flatnonzero(np.frombuffer(line, np.uint8) == SPACE), positions
    ).tolist()


def word_hashes(text: str) -> np.ndarray:
    """Return a 64-bit hash of each lowercased, whitespace-delimited word."""
    words = text.lower().split()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def character_ngram_counts(
    text: str, max_n: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams of 1 to ``max_n`` characters into ``2**hash_bits`` buckets. Return the non-empty buckets and their counts."""
    if len(text) <= _SLICE_CHARACTERS:
        return np.unique(_ngram_buckets(text, max_n, hash_bits), return_counts=True)
    counts = np.zeros(2**hash_bits, np.int64)
    for start in range(0, len(text), _SLICE_CHARACTERS):
        chunk = text[start : start + _SLICE_CHARACTERS + max_n - 1]
        counts += np.bincount(
            _ngram_buckets(chunk, max_n, hash_bits), minlength=2**hash_bits
        )
    nonempty_buckets = np.flatnonzero(counts)
    return nonempty_buckets, counts[nonempty_buckets]


def _ngram_buckets(chunk: str, max_n: int, hash_bits: int) -> np.ndarray:
    """Return the hash buckets of the n-grams that start in the first ``_SLICE_CHARACTERS`` characters of ``chunk``."""
    char_codes = code_points(chunk)
    hashes = np.ones(len(char_codes) + 1, np.uint32)
    hashes_by_length = []
    for offset in range(max_n):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + char_codes[offset:]) * _GOLDEN_RATIO
        hashes_by_length.append(hashes[:_SLICE_CHARACTERS])
    return np.concatenate(hashes_by_length) >> (32 - hash_bits)
