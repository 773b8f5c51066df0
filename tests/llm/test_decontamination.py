import random
import re

import pytest

from riskframe.llm import queries
from riskframe.llm.decontamination import drop_contaminated, find_contamination
from riskframe.llm.sql import BENCHMARK_CONTAMINATION_SQL
from tests.llm.support import (
    make_edge_case_documents,
    collect_by_id,
    collect_doc_ids,
    make_documents_df,
    physical_plan,
    generate_text,
)
from tests.support import assert_matches_sql, make_df

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def brute_force_overlap(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    def tokenize(content: str | None) -> list[bytes]:
        return [word.encode().lower() for word in WORD_PATTERN.findall(content or "")]

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for window in (
            item_words[i : i + window_words]
            for i in range(max(len(item_words) - window_words + 1, 1))
            if item_words
        ):
            for start in (
                start
                for start in range(len(doc_words))
                if doc_words[start : start + len(window)] == window
            ):
                hit_positions.update(range(start, start + len(window)))
                matched_ids.add(item_id)
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text or "")]
    starts = [
        word_spans[pos][0]
        for pos in sorted(hit_positions)
        if pos - 1 not in hit_positions
    ]
    ends = [
        word_spans[pos][1]
        for pos in sorted(hit_positions)
        if pos + 1 not in hit_positions
    ]
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        list(zip(starts, ends)),
    )


@pytest.mark.parametrize("max_window_bytes", [10**6, 300])
def test_contamination_matches_brute_force_with_single_or_multiple_automata(
    spark, max_window_bytes
):
    rng = random.Random(1)

    def make_random_text(num_words: int) -> str:
        words = rng.choices(
            ["a", "A", "ab", "b", "É", "é", "😀", "7", "b\u00a0"], k=num_words
        )
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\x00"]) for word in words
        )

    items = [
        (rng.choice([None, 2, 10, item_id]), make_random_text(rng.randint(2, 7)))
        for item_id in range(14)
    ]
    items += [(50, None), (51, "?!"), items[0]]
    texts = [make_random_text(rng.randint(0, 30)) for _ in range(150)] + [None, ""]
    docs_df = make_documents_df(spark, texts)
    options = {"window_words": 3, "max_window_bytes": max_window_bytes}
    rows_by_id = collect_by_id(
        find_contamination(docs_df, make_df(spark, items, BENCHMARK_SCHEMA), **options)
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        spans = [(span["start"], span["end"]) for span in row["spans"]]
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            spans,
        ) == brute_force_overlap(text, items, 3)
    clean_ids = collect_doc_ids(
        drop_contaminated(docs_df, make_df(spark, items, BENCHMARK_SCHEMA), **options)
    )
    assert 10 < len(clean_ids) < 140 and clean_ids == sorted(
        doc_id for doc_id, row in rows_by_id.items() if not row["n_hit"]
    )


def test_text_columns_are_windowed_separately_and_spans_index_original_text(spark):
    benchmark_df = make_df(
        spark,
        [("q1", "Who wrote it?", "Nobody at all")],
        "name string, question string, answer string",
    )
    text = "😀 so: WHO, wrote\nit... and nobody at ALL! whoever wrote it nobody"
    result_df = find_contamination(
        make_documents_df(spark, [text]),
        benchmark_df,
        item_id="name",
        item_texts=("question", "answer"),
    )
    assert [text[span.start : span.end] for span in result_df.first().spans] == [
        "WHO, wrote\nit",
        "nobody at ALL",
    ]
    assert "Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize("max_window_bytes", [10**6, 700])
def test_handles_edge_case_rows(spark, max_window_bytes):
    docs_df = make_edge_case_documents(spark)
    benchmark_df = make_df(
        spark,
        [
            (1, " ".join(generate_text(4, 200_000).split()[-10:])),
            (2, generate_text(5, 10, "de")),
        ],
        BENCHMARK_SCHEMA,
    )
    result_df = find_contamination(
        docs_df, benchmark_df, max_window_bytes=max_window_bytes
    )
    assert collect_doc_ids(result_df) == collect_doc_ids(docs_df) and collect_doc_ids(
        result_df.filter("n_hit = 10")
    ) == [4, 5, 5]
    clean_df = drop_contaminated(
        docs_df, benchmark_df, max_window_bytes=max_window_bytes
    )
    assert clean_df.columns == docs_df.columns and collect_doc_ids(clean_df) == [
        1,
        2,
        3,
        6,
        None,
        None,
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert find_contamination(
        make_documents_df(spark, ["a b"]), make_df(spark, [], BENCHMARK_SCHEMA)
    ).first() == (0, 2, [], [], 0)


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.benchmark_contamination(spark, small_data),
        BENCHMARK_CONTAMINATION_SQL,
        small_data,
    )
