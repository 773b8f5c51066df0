"""Tests for secret scanning. All keys, tokens and passwords in this file are fake test data."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import queries, randomness
from riskframe.llm.secret_scan import find_secrets
from tests.llm.support import (
    assert_no_python_udfs,
    make_edge_case_documents,
    collect_by_id,
    collect_doc_ids,
    make_documents_df,
    read_parquet_rows,
)

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
NON_SECRETS = """getElementsByClassName AbstractSingletonProxyFactoryBean internationalization2024
    abcdefghijklmnopqrstuvwxyz012345 A1A1A1A1A1A1A1A1A1A1A1A1 my_long_variable_name_v2 release-notes-for-version-12
    XXXXXXXXXXXXXXXXXXXXXXX2 00000000000000000000000A src/main/java/org/example1""".split()


def shaped_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def get_spans(row: dict, is_random: bool) -> list[tuple[str, int, int]]:
    return [
        (s["kind"], s["start"], s["end"])
        for s in row["spans"]
        if (s["kind"] == "random") == is_random
    ]


def generate_random_keys(count: int, encoding: str, length: int) -> list[str]:
    rng = random.Random(f"{encoding}{length}")
    return [
        "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))
        for _ in range(count)
    ]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(2)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "é",
        "\n",
        "AKIA",
        "ABCD23",
        "0f" * 8,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(200)]
    texts += [
        "token=token: abcdefgh",
        "AKIA" + "B" * 11,
        "AKIA" + "B" * 12,
        "a" * 31,
        "a" * 32,
    ]
    rows_by_id = collect_by_id(find_secrets(make_documents_df(spark, texts)))
    assert [
        get_spans(rows_by_id[doc_id], False) for doc_id in range(len(texts))
    ] == list(map(shaped_spans, texts))


def test_query_digests_match_brute_force(spark, medium_data):
    result_df = queries.secret_spans(spark, medium_data)
    assert_no_python_udfs(result_df)
    rows_by_id = collect_by_id(result_df)
    for document in read_parquet_rows(medium_data, "documents"):
        row, expected_spans = rows_by_id[document["doc_id"]], [
            ":".join(map(str, span)) for span in shaped_spans(document["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in REFERENCE_PATTERNS
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == expected_spans


def test_randomness_p_values_match_reference_formulas(spark):
    token = "00112233445566778899aabbccddeeff0f0f"
    p_values = (
        make_documents_df(spark, [token])
        .select(randomness.p_values(F.col("text"), F.lit("hex")))
        .first()[0]
    )
    codes = np.array([int(symbol, 16) for symbol in token])
    lag_products = (codes[1:] - 7.5) * (codes[:-1] - 7.5) / np.arange(16).var()
    num_pairs = len(token) - 1
    num_letters = (codes > 9).sum()
    expected_letters = len(token) * 6 / 16

    def two_sided_p_value(z: float) -> float:
        return math.erfc(abs(z) / math.sqrt(2))

    assert p_values.runs == pytest.approx(
        two_sided_p_value((2 * (lag_products < 0).sum() - num_pairs) / num_pairs**0.5),
        abs=1e-4,
    )
    assert p_values.serial == pytest.approx(
        two_sided_p_value(lag_products.sum() / num_pairs**0.5), abs=1e-4
    )
    assert p_values.classes == pytest.approx(
        two_sided_p_value(
            (num_letters - expected_letters) / (expected_letters * 10 / 16) ** 0.5
        ),
        abs=0.05,
    )
    assert p_values.symbols > 0.99


@pytest.mark.parametrize(
    ("encoding", "length"),
    [("hex", 40), ("base32", 26), ("base62", 22), ("base64", 64)],
)
def test_p_values_of_random_tokens_are_approximately_uniform(spark, encoding, length):
    p_value_col = randomness.combined_p_value(F.col("text"), F.lit(encoding))
    p_values = np.array(
        make_documents_df(spark, generate_random_keys(1500, encoding, length))
        .select(p_value_col)
        .collect()
    )
    assert (
        0.025 < (p_values < 0.05).mean() < 0.075
        and 0.42 < (p_values < 0.5).mean() < 0.58
    )


def test_detects_random_keys_and_ignores_non_secrets(spark):
    encodings = ("upper_hex", "base32", "base62", "base64", "base64url")
    random_keys = [
        key for encoding in encodings for key in generate_random_keys(40, encoding, 40)
    ]
    rows_by_id = collect_by_id(
        find_secrets(
            make_documents_df(
                spark, [f"é😀 {token}." for token in random_keys + NON_SECRETS]
            )
        )
    )
    assert (
        sum(
            ("random", 3, 43) in get_spans(rows_by_id[doc_id], True)
            for doc_id in range(200)
        )
        >= 194
    )
    assert not any(
        get_spans(rows_by_id[doc_id], True) for doc_id in range(200, len(rows_by_id))
    )


def test_key_span_excludes_surrounding_path(spark):
    text = f"hooks/team-1/{generate_random_keys(1, 'base62', 32)[0]}/send"
    assert get_spans(
        collect_by_id(find_secrets(make_documents_df(spark, [text])))[0], True
    ) == [("random", 13, 45)]


def test_rejections_follow_benjamini_hochberg_per_length_and_ignore_duplicates(spark):
    rng = random.Random(3)
    biased_tokens = [
        "".join(rng.choices("0123456789abcdef", range(1, 17), k=24)) for _ in range(150)
    ]
    tokens = sorted(
        {
            *biased_tokens,
            *generate_random_keys(100, "hex", 24),
            *generate_random_keys(100, "hex", 70),
        }
    )
    docs_df = make_documents_df(spark, tokens + tokens[:1] * 300)
    p_values = dict(
        docs_df.select(
            "text", randomness.combined_p_value(F.col("text"), F.lit("hex"))
        ).collect()
    )
    rows_by_id = collect_by_id(find_secrets(docs_df))
    for length in (24, 70):
        rounded_p_values = {
            t: 10 ** -(math.floor(-20 * math.log10(p)) / 20)
            for t, p in p_values.items()
            if len(t) == length
        }
        ranked_p_values = enumerate(sorted(rounded_p_values.values()), 1)
        cutoff = max(
            (
                p
                for rank, p in ranked_p_values
                if p <= 0.05 * rank / len(rounded_p_values)
            ),
            default=0,
        )
        assert (cutoff > 0) == (length == 24)
        assert all(
            bool(get_spans(rows_by_id[tokens.index(token)], True)) == (p > cutoff)
            for token, p in rounded_p_values.items()
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    assert collect_doc_ids(
        find_secrets(docs_df).filter(F.size("spans") == 0)
    ) == collect_doc_ids(docs_df)
    assert find_secrets(make_documents_df(spark, [])).count() == 0


def test_handles_very_long_token_and_text_with_many_secrets(spark):
    many_secrets_text = "é token=abcdefgh " * 20_000
    rows_by_id = collect_by_id(
        find_secrets(
            make_documents_df(
                spark,
                [generate_random_keys(1, "base62", 300_000)[0], many_secrets_text],
            )
        )
    )
    assert get_spans(rows_by_id[0], True) == [("random", 0, 300_000)] and get_spans(
        rows_by_id[1], False
    ) == shaped_spans(many_secrets_text)
