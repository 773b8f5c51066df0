import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import queries, texts
from riskframe.llm.language_id import (
    fit_temperature,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from riskframe.llm.linear import Ftrl, sample_texts, softmax
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_edge_case_documents,
    collect_by_id,
    collect_doc_ids,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 5 + seed % 40, lang), lang, None)
        for lang in SYLLABLES
        for seed in range(150)
    ]
    return train_language_model(
        make_df(spark, rows, DOCUMENT_SCHEMA), max_examples_per_language=100
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_data):
    predictions = collect_by_id(queries.predicted_languages(spark, medium_data))
    documents = read_parquet_rows(medium_data, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out = [
        (predictions[row["doc_id"]], row["lang"])
        for row in documents
        if predictions[row["doc_id"]]["held_out"]
    ]
    accuracy = np.mean([row["lang_pred"] == lang for row, lang in held_out])
    assert len(predictions) == len(documents) and accuracy > 0.98
    assert np.mean([row["score"] for row, _ in held_out]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    docs_df = queries.read_input(spark, small_data, "documents")
    masked_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "xx"
    ).otherwise(F.col("lang"))
    docs_df.withColumn("lang", masked_lang).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    before, after = (
        collect_by_id(queries.predicted_languages(spark, data_dir))
        for data_dir in (small_data, str(tmp_path))
    )
    assert before == after


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    german_with_english_prefix = (
        f"{generate_text(1, 300)} {generate_text(1, 9000, 'de')}"
    )
    cases = {
        generate_text(900, 8, "ru"): "ru",
        german_with_english_prefix: "de",
        "12 ² 😀!": "und",
        None: "und",
    }
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, list(cases)), model)
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert collect_doc_ids(
        filter_by_language(
            make_documents_df(spark, list(cases)), model, languages=frozenset({"ru"})
        )
    ) == [0]
    assert collect_doc_ids(
        filter_by_language(
            make_documents_df(spark, ["漢字仮名", generate_text(901, 20)]), model
        )
    ) == [1]


def test_handles_edge_case_rows_and_empty_training_set(spark, model):
    docs_df = make_edge_case_documents(spark)
    assert train_language_model(docs_df).languages == ("de", "en")
    assert collect_doc_ids(identify_languages(docs_df, model)) == collect_doc_ids(
        docs_df
    )
    untrained_model = train_language_model(docs_df.limit(0))
    assert untrained_model.predict("words") == ("und", 0.0)
    for filtered_df in (
        filter_by_language(docs_df, model),
        filter_by_language(docs_df, untrained_model),
    ):
        assert filtered_df.schema == docs_df.schema and collect_doc_ids(
            filtered_df
        ) == [4, 5, 5, 6, None]


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    examples = [
        (
            (np.array([y, rng.integers(2, 50)]), np.ones(2, "f4")),
            np.eye(2, dtype="f4")[y],
        )
        for y in labels
    ]
    dense, sparse = (
        learner.weights(*learner.learn(examples, (50, 2)))
        for learner in (Ftrl(l1=0), Ftrl(l1=1))
    )
    assert (
        dense[2:].all()
        and not sparse[2:].any()
        and sparse[:2].argmax(axis=1).tolist() == [0, 1]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (20_000, 3))
    assert fit_temperature(
        4 * logits, rng.multinomial(1, softmax(logits))
    ) == pytest.approx(4, rel=0.05)


def test_sample_is_capped_per_stratum_and_independent_of_duplicates_and_partitioning(
    spark,
):
    rows = [("big", str(i)) for i in range(3000)] + [
        ("small", "a"),
        ("small", "b"),
        (None, "c"),
    ]
    original_df, duplicated_df = (
        make_df(spark, input_rows, "stratum string, text string")
        for input_rows in (rows, rows[::-1] * 2)
    )
    sample = sorted(sample_texts(original_df, 200).collect())
    stratum_sizes = Counter(row.stratum for row in sample)
    assert 180 <= stratum_sizes.pop("big") <= 200 and stratum_sizes == {"small": 2}
    assert sample == sorted(sample_texts(duplicated_df.repartition(5), 200).collect())


def test_chunking_long_text_preserves_ngram_counts(monkeypatch):
    text = generate_text(3, 300, "de")
    unchunked = texts.character_ngram_counts(text, 3, 18)
    monkeypatch.setattr(texts, "_SLICE_CHARACTERS", 101)
    assert all(
        map(np.array_equal, unchunked, texts.character_ngram_counts(text, 3, 18))
    )
    assert unchunked[1].sum() == 3 * len(text) - 3
