"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

A *window* is a word n-gram from a benchmark item; a non-empty item shorter than n words forms a
single window. All windows go into one automaton, which scans each normalised document once.
The corpus is not shuffled. Text is tokenised with ``texts.tokenize_words``, so matching ignores
case and punctuation.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import (
    fields,
    apply_text_udf,
    apply_value_udf,
    find_word_bounds,
    tokenize_words,
    readable,
    count_spaces_before,
)
from riskframe.operators.joins import broadcast_if_small
from riskframe.sources.tables import stage

WINDOW_WORDS = 10
# Maximum total size of the windows in one automaton. The automaton uses about 50 times as much memory.
MAX_WINDOW_BYTES = 4 * 2**20

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_SCHEMA = f"n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"


class Span(NamedTuple):
    first_word: int
    end_word: int
    start: int
    end: int


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``item_ids``, ``spans`` and ``n_hit`` for each row of ``docs_df``.

    ``spans`` are the maximal ranges covered by matching windows, as word indices and as code point
    offsets into the original text, both end-exclusive. ``n_hit`` is the number of words they cover.
    ``item_ids`` lists the matched items as sorted strings. Windows are built separately for each
    ``item_texts`` column, such as a question and its answer.

    Null or empty text has no words, in both documents and items. An item with a null id contributes
    spans but is not listed, and items that share an id are listed once. Duplicate documents and those
    with a null id are preserved. An empty benchmark produces no matches.

    A benchmark exceeding ``max_window_bytes`` is sharded across several automata; the result is the same.
    """
    shards = _shard_benchmark(
        benchmark_df, item_id, item_texts, window_words, max_window_bytes
    )
    texts_df = docs_df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if len(shards) == 1:
        findings_df = texts_df.select(
            "doc_id",
            _contamination_column(
                _broadcast_automaton(shards[0], window_words), "text"
            ),
        )
    else:
        findings_df = _merge_scan_results(
            list(_scan_shards_sequentially(texts_df, shards, window_words))
        )
    matched_word_count = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return findings_df.withColumn("n_hit", matched_word_count)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, based on text alone. Other rows are unchanged."""
    shards = _shard_benchmark(
        benchmark_df, item_id, item_texts, window_words, max_window_bytes
    )
    if len(shards) == 1:
        automaton = _broadcast_automaton(shards[0], window_words)
        return docs_df.filter(
            apply_text_udf(
                lambda content: _is_clean(automaton.value, content), "boolean", text
            )
        )
    texts_df = docs_df.select(F.lit(0).alias("doc_id"), F.col(text).alias("text"))
    findings_df = functools.reduce(
        DataFrame.union, _scan_shards_sequentially(texts_df, shards, window_words)
    )
    contaminated_df = broadcast_if_small(
        findings_df.filter(F.size("spans") > 0).select("digest").distinct()
    )
    return docs_df.join(
        contaminated_df,
        F.sha2(docs_df[text], 256) == contaminated_df.digest,
        "left_anti",
    )


def _shard_benchmark(
    benchmark_df: DataFrame,
    item_id: str,
    item_texts: Sequence[str],
    window_words: int,
    max_window_bytes: int,
) -> list[DataFrame]:
    """Hash-partition the distinct benchmark passages into shards, each estimated to fit in one automaton."""
    if window_words < 1:
        raise ValueError("A window has at least one word")
    passage = F.explode(F.array(*map(readable, item_texts))).alias("passage")
    passages_df = benchmark_df.select(
        F.col(item_id).cast("string").alias("item"), passage
    )
    total_bytes = passages_df.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    num_shards = max(math.ceil(total_bytes * window_words / max_window_bytes), 1)
    shard_id = F.pmod(F.xxhash64("item", "passage"), F.lit(num_shards))
    return [passages_df.filter(shard_id == i).distinct() for i in range(num_shards)]


def _broadcast_automaton(shard_df: DataFrame, window_words: int) -> Broadcast:
    """Build and broadcast an automaton that maps each window to its word count and source item ids."""
    item_ids_by_window = defaultdict(set)
    for item_id, passage in shard_df.collect():
        if words := tokenize_words(passage):
            for start in range(max(len(words) - window_words + 1, 1)):
                item_ids_by_window[
                    _join_words(words[start : start + window_words])
                ].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        automaton.add_word(
            window.decode("latin-1"),
            (window.count(b" ") - 1, frozenset(item_ids - {None})),
        )
    automaton.make_automaton()
    return shard_df.sparkSession.sparkContext.broadcast(automaton)


def _join_words(words: Sequence[bytes]) -> bytes:
    """Join words with single spaces and pad both ends, so that a window matches only whole words."""
    return b" ".join([b"", *words, b""])


def _iter_matches(
    automaton: ahocorasick.Automaton, normalized_text: bytes
) -> Iterable[tuple[int, tuple[int, frozenset]]]:
    return automaton.iter(normalized_text.decode("latin-1")) if len(automaton) else ()


def _is_clean(automaton: ahocorasick.Automaton, text: str) -> bool:
    return not any(_iter_matches(automaton, _join_words(tokenize_words(text))))


def _contamination_column(automaton: Broadcast, text: str) -> Column:
    return fields(
        apply_text_udf(
            lambda content: _scan_text(automaton.value, content), _FINDINGS_SCHEMA, text
        )
    )


def _scan_text(
    automaton: ahocorasick.Automaton, text: str
) -> tuple[int, list[str], list[Span]]:
    words = tokenize_words(text)
    normalized_text = _join_words(words)
    matches = list(_iter_matches(automaton, normalized_text))
    if not matches:
        return len(words), [], []
    match_ends, windows = zip(*matches)
    word_starts, word_ends = find_word_bounds(text)
    spans = (
        Span(
            end_word - length,
            end_word,
            word_starts[end_word - length],
            word_ends[end_word - 1],
        )
        for end_word, (length, _) in zip(
            count_spaces_before(normalized_text, match_ends), windows
        )
    )
    return (
        len(words),
        sorted(frozenset().union(*{item_ids for _, item_ids in windows})),
        _merge_spans(spans),
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for span in sorted(spans):
        if not merged or span.first_word > merged[-1].end_word:
            merged.append(span)
        elif span.end_word > merged[-1].end_word:
            merged[-1] = merged[-1]._replace(end_word=span.end_word, end=span.end)
    return merged


def _scan_shards_sequentially(
    texts_df: DataFrame, shards: Sequence[DataFrame], window_words: int
) -> Iterator[DataFrame]:
    """Stage the scan results one shard at a time, so that a worker never holds two automata in memory."""
    for shard_df in shards:
        automaton = _broadcast_automaton(shard_df, window_words)
        yield stage(
            texts_df.select(
                "doc_id",
                F.sha2("text", 256).alias("digest"),
                _contamination_column(automaton, "text"),
            )
        )
        automaton.unpersist()


def _merge_scan_results(scan_results: Sequence[DataFrame]) -> DataFrame:
    grouped_docs = functools.reduce(DataFrame.union, scan_results).groupBy(
        "doc_id", "digest", "n_words"
    )
    aggregated_df = grouped_docs.agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
        F.flatten(F.collect_set("spans")).alias("spans"),
        (F.count("*") / len(scan_results)).cast("int").alias("repeats"),
    )
    merged_spans = apply_value_udf(
        lambda spans: _merge_spans(Span(**span) for span in spans), _SPANS_TYPE, "spans"
    )
    duplicate_index = F.explode(F.sequence(F.lit(1), "repeats")).alias("repeat")
    return aggregated_df.select(
        "doc_id", "n_words", "item_ids", merged_spans.alias("spans"), duplicate_index
    ).drop("repeat")
