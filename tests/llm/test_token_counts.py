import base64
import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers

from riskframe.llm import queries
from riskframe.llm.token_counts import (
    Tokenizer,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.support import (
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows_equal


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_counts(texts: list[str | None]) -> list[int]:
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def expected_histogram(lengths: list[int]) -> list[tuple]:
    values = np.array(lengths)
    return [
        (
            n,
            sum(values == n),
            sum(values >= n),
            values[values >= n].sum(),
            np.mean(values <= n),
            np.minimum(values, n).sum(),
        )
        + (len(values), values.sum())
        for n in sorted(set(lengths))
    ]


@pytest.fixture
def one_token_per_byte(tmp_path) -> Tokenizer:
    vocab_path = tmp_path / "bytes.tiktoken"
    vocab_path.write_bytes(
        b"\n".join(
            b"%s %d" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
        )
    )
    return Tokenizer(str(vocab_path))


def test_histogram_query_matches_reference_token_counts(spark, small_data):
    lengths = reference_token_counts(
        [row["text"] for row in read_parquet_rows(small_data, "documents")]
    )
    assert sorted(
        queries.token_length_histogram(spark, small_data).collect()
    ) == expected_histogram(lengths)


def test_truncated_totals_and_quantiles_match_numpy(
    spark, one_token_per_byte, many_ranges
):
    lengths = np.random.default_rng(0).integers(0, 90, 200)
    histogram = length_histogram(
        make_documents_df(spark, ["x" * length for length in lengths]),
        one_token_per_byte,
    )
    limits = range(0, 100, 9)
    quantiles = [0, 0.1, 0.5, 0.99, 1]
    retained_tokens = {limit: int(np.minimum(lengths, limit).sum()) for limit in limits}
    assert_rows_equal(
        truncated_totals(histogram, limits),
        [
            (
                limit,
                int(sum(lengths > limit)),
                retained_tokens[limit],
                int(lengths.sum()) - retained_tokens[limit],
            )
            for limit in limits
        ],
    )
    assert_rows_equal(
        length_quantiles(histogram, quantiles),
        [
            (float(q), int(np.quantile(lengths, q, method="inverted_cdf")))
            for q in quantiles
        ],
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_token_counts_are_exact_for_long_texts_and_special_tokens(spark, name):
    texts = [
        generate_text(1, 40_000).replace("th ", "th \n\n  "),
        "a" + " " * 1_100_000 + "b's\x1c",
        "<|endoftext|> 😀",
        None,
    ]
    counts_df = make_documents_df(spark, texts).select(
        "doc_id", Tokenizer(tokenizer_path(name)).length_of("text")
    )
    assert sorted(counts_df.collect()) == list(enumerate(reference_token_counts(texts)))


def test_supports_sentencepiece_models(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    text = generate_text(2, 50, "de")
    expected = len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    assert (
        length_histogram(make_documents_df(spark, [text]), Tokenizer(path))
        .first()
        .n_tokens
        == expected
    )


def test_handles_edge_case_documents_and_empty_input(spark, one_token_per_byte):
    docs = make_edge_case_documents(spark)
    lengths = [len((row.text or "").encode()) for row in docs.collect()]
    assert sorted(
        length_histogram(docs, one_token_per_byte).collect()
    ) == expected_histogram(lengths)
    empty_histogram = length_histogram(make_documents_df(spark, []), one_token_per_byte)
    assert (
        empty_histogram.count(),
        truncated_totals(empty_histogram, [5]).first(),
    ) == (0, (5, 0, 0, 0))
    assert length_quantiles(empty_histogram, [0.5]).first() == (0.5, None)
