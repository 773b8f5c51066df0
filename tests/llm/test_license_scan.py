import random

import pytest
from pyspark.sql import functions as F

from riskframe.llm import queries
from riskframe.llm.license_scan import (
    GRAM_BYTES,
    WINDOW_GRAMS,
    TemplateIndex,
    align,
    find_licenses,
    winnow,
)
from riskframe.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.support import (
    make_edge_case_documents,
    collect_by_id,
    collect_doc_ids,
    make_documents_df,
    physical_plan,
    generate_text,
    read_parquet_rows,
)

TEMPLATE_INDEX = TemplateIndex(TEMPLATES)


def matched_licenses(text: str) -> list[str]:
    return [match[2] for match in TEMPLATE_INDEX.matches(text, 0.75)]


def test_each_template_matches_itself_with_correct_span(spark):
    texts = [
        f"😀 {generate_text(1, 30)}\n# {template.text.upper()}\n{generate_text(2, 30)}"
        for template in TEMPLATES
    ]
    result_df = find_licenses(make_documents_df(spark, texts))
    rows_by_id = collect_by_id(result_df)
    for doc_id, template in enumerate(TEMPLATES):
        (match,) = rows_by_id[doc_id]["matches"]
        assert (match["license"], match["terms"], match["coverage"]) == (
            template.license,
            template.terms,
            1.0,
        )
        assert texts[doc_id][
            match["start"] : match["end"]
        ] == template.text.upper().rstrip(".")
    assert "Exchange" not in physical_plan(result_df)


def test_edits_reduce_coverage_and_fragments_do_not_match():
    words = TEMPLATES[0].text.replace("/", " ").split()
    edited_words = [
        *words[:10],
        "three",
        "new",
        "words",
        *words[10:30],
        *words[36:50],
        "other",
        *words[51:],
    ]
    ((start, end, license_id, _, coverage),) = TEMPLATE_INDEX.matches(
        " ".join(edited_words), 0.75
    )
    assert (start, end, license_id, coverage) == (
        0,
        len(" ".join(edited_words)) - 1,
        "MIT",
        (len(words) - 7) / len(words),
    )
    assert matched_licenses(" ".join(words[:40])) == []


def test_keywords_distinguish_similar_notices():
    assert (
        matched_licenses(
            "Released under the Acme License. All rights granted. Licensed under CC BY-NC 3.0"
        )
        == []
    )
    assert matched_licenses(
        "Distributed under the MIT license; licensed under CC BY-NC-SA 4.0"
    ) == ["MIT", "CC-BY-NC-SA-4.0"]


def test_reports_every_occurrence_in_long_text():
    assert (
        len(matched_licenses(generate_text(1, 100_000) + " All rights reserved." * 500))
        == 500
    )


def test_winnowing_detects_shared_substrings_of_guaranteed_length():
    rng = random.Random(0)
    for _ in range(300):
        shared = rng.randbytes(GRAM_BYTES + WINDOW_GRAMS - 1)
        left, right = (
            rng.randbytes(rng.randint(0, 30)) + shared + rng.randbytes(9)
            for _ in range(2)
        )
        assert set(winnow(left)[1]) & set(winnow(right)[1])
    assert len(winnow(rng.randbytes(90_000))[0]) == pytest.approx(
        90_000 * 2 / (WINDOW_GRAMS + 1), rel=0.03
    )


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = random.Random(1)
    for _ in range(200):
        template, words = (
            rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 12)) for _ in range(2)
        )
        scores = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
        for i, template_word in enumerate(template):
            for j, word in enumerate(words):
                diagonal_score = scores[i][j] + (2 if word == template_word else -1)
                scores[i + 1][j + 1] = max(
                    0, diagonal_score, scores[i][j + 1] - 1, scores[i + 1][j] - 1
                )
        assert align(template, words, range(-12, 13)).score == max(map(max, scores))


def test_query_finds_exactly_the_declared_licenses(spark, medium_data):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    rows_by_id = collect_by_id(queries.license_matches(spark, medium_data))
    for row in read_parquet_rows(medium_data, "documents"):
        expected = [
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in row["text"]
        ]
        assert rows_by_id[row["doc_id"]]["licenses"] == ",".join(expected)


def test_handles_edge_case_rows_empty_input_and_invalid_templates(spark):
    docs_df = make_edge_case_documents(spark)
    assert collect_doc_ids(
        find_licenses(docs_df).filter(F.size("matches") == 0)
    ) == collect_doc_ids(docs_df)
    assert find_licenses(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="too short"):
        find_licenses(docs_df, [LicenseTemplate("X", "permissive", "X license")])
