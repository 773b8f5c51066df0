"""Exact token counts for a corpus, stored as a histogram of document lengths.

Each text is tokenized once and only its length is shuffled. The histogram has one row per distinct length;
its suffix sums give totals, quantiles and the truncation loss at any context limit without rescanning the corpus.
"""

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import apply_text_udf
from riskframe.operators import ordering

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 * 2**20

# Standard byte-level BPE pre-tokenization. The first alternative only avoids backtracking on trailing whitespace.
_BYTE_BPE_SPLIT_PATTERN = r"""\s++$|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Matches at the last character of a Unicode whitespace run; the pattern above always splits just before it.
_CHUNK_BOUNDARY_PATTERN = re.compile(r"[^\S\x1c-\x1f][\S\x1c-\x1f]")
_CHUNK_CHARACTERS = 100_000


class Tokenizer:
    """A tokenizer loaded from BPE ranks (``.tiktoken``), a ``tokenizers`` ``.json``, or a SentencePiece ``.model``.

    The file is read on the driver and shipped to executors with the job. It defaults to
    ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    Special tokens are neither added nor recognised: their strings are encoded as ordinary text.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a vocabulary file, or set TOKENIZER_DIR")
        vocab_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if (
            vocab_file.suffix not in _COUNTER_FACTORIES
            or vocab_file.stat().st_size > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"{vocab_file} is no {' or '.join(_COUNTER_FACTORIES)} file of at most {MAX_VOCABULARY_BYTES} bytes"
            )
        self._load = functools.partial(
            _COUNTER_FACTORIES[vocab_file.suffix], vocab_file.read_bytes()
        )

    def length_of(self, text: str) -> Column:
        """Return the untruncated token count of the ``text`` column, or 0 for null."""
        load_counter, counter_cache = self._load, []

        def count_tokens(content: str) -> int:
            if not counter_cache:
                counter_cache.append(load_counter())
            return counter_cache[0](content)

        return apply_text_udf(count_tokens, "bigint", text)


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, *, text: str = "text"
) -> DataFrame:
    """Build a histogram with one row per distinct document length ``n_tokens``.

    ``documents`` counts the documents of that length; ``documents_at_least`` and ``tokens_at_least``
    also include all longer ones. ``quantile`` is the fraction of documents of at most that length.
    ``truncated_tokens`` is how many of ``total_tokens`` remain if all ``total_documents`` are truncated to it.

    Rows are not deduplicated. Null or empty text has length 0, and empty input gives an empty result.
    """
    length = F.col("n_tokens")
    doc_count = F.col("documents")
    lengths_df = docs.select(tokenizer.length_of(text).alias("n_tokens"))
    counts_df = lengths_df.groupBy(length).agg(F.count("*").alias("documents"))
    totals_df = ordering.with_running_aggregates(
        counts_df.withColumn("descending", -length),
        ["descending"],
        {
            "documents_longer": ordering.sum_before(doc_count),
            "tokens_longer": ordering.sum_before(length * doc_count),
            "total_documents": ordering.sum_overall(doc_count),
            "total_tokens": ordering.sum_overall(length * doc_count),
        },
    )
    return totals_df.select(
        length,
        doc_count,
        (totals_df.documents_longer + doc_count).alias("documents_at_least"),
        (totals_df.tokens_longer + length * doc_count).alias("tokens_at_least"),
        (
            (totals_df.total_documents - totals_df.documents_longer)
            / totals_df.total_documents
        ).alias("quantile"),
        (
            totals_df.total_tokens
            - totals_df.tokens_longer
            + length * totals_df.documents_longer
        ).alias("truncated_tokens"),
        "total_documents",
        "total_tokens",
    )


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` after truncating to each ``context_limit``."""

    def totals_at_limit(limit: int) -> Column:
        long_doc_count, long_doc_tokens = (
            F.zeroifnull(
                F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)))
            )
            for suffix_sum_col in ("documents_at_least", "tokens_at_least")
        )
        tokens_lost = long_doc_tokens - limit * long_doc_count
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            long_doc_count.alias("documents_cut"),
            (F.zeroifnull(F.max("total_tokens")) - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )

    return histogram.agg(
        F.array(*map(totals_at_limit, context_limits)).alias("rows")
    ).select(F.inline("rows"))


def length_quantiles(histogram: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` whose ``quantile`` reaches each ``level``, or null if there is none."""

    def quantile_at_level(level: float) -> Column:
        length = F.min(F.when(F.col("quantile") >= level, F.col("n_tokens")))
        return F.struct(F.lit(float(level)).alias("level"), length.alias("n_tokens"))

    return histogram.agg(F.array(*map(quantile_at_level, levels)).alias("rows")).select(
        F.inline("rows")
    )


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split the text into chunks at boundaries that do not change its byte-level BPE encoding."""
    start = 0
    while boundary := _CHUNK_BOUNDARY_PATTERN.search(text, start + _CHUNK_CHARACTERS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _rank_file_counter(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_BYTE_BPE_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(chunk)) for chunk in _split_into_chunks(text)
    )


def _json_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _rank_file_counter,
    ".json": _json_counter,
    ".model": _sentencepiece_counter,
}
