"""Tests for quality scoring. The cluttered and repetitive texts are intentionally corrupted."""

import numpy as np
import pytest

from riskframe.llm import queries
from riskframe.llm.quality import score_quality, train_quality_model
from riskframe.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    fit_label_model,
    apply_labellers,
)
from tests.llm.support import (
    make_edge_case_documents,
    collect_by_id,
    collect_doc_ids,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)


def test_expectation_maximisation_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    true_classes = rng.choice(3, 60_000, p=[0.8, 0.15, 0.05])
    accuracies = np.array(
        [
            [0.95, 0.9, 0.6, 0.97, 0.9, 0.8],
            [0.9, 0.8, 0.7, 0.1, 0.1, 0.2],
            [0.1, 0.1, 0.4, 0.9, 0.95, 0.8],
        ]
    )
    is_correct = rng.random((len(true_classes), 6)) < accuracies[true_classes]
    votes = np.where(is_correct == (true_classes == 0)[:, None], GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.85
    )
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), ["a", "a", "a", "b", "b", "b"]
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    assert model.shares == pytest.approx([0.8, 0.15, 0.05], abs=0.01)
    model_preds = model.good_probability(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (true_classes == 0))
        > np.mean(majority_preds == (true_classes == 0)) + 0.05
    )


def test_labellers_abstain_on_short_texts_and_flag_only_their_target_fault():
    assert (
        set(apply_labellers("", LABELLERS))
        == set(apply_labellers("BUY!! NOW!!", LABELLERS))
        == {ABSTAIN}
    )
    cluttered = generate_text(1, 80).upper().replace(" ", "!! ")
    repetitive = "the " * 80
    for text, fault in ((cluttered, "clutter"), (repetitive, "repetition")):
        assert apply_labellers(text, LABELLERS) == [
            BAD if labeller.fault == fault else GOOD for labeller in LABELLERS
        ]


def test_query_agrees_with_unseen_ground_truth_labels(spark, medium_data):
    rows_by_id = collect_by_id(queries.quality_scores(spark, medium_data))
    labels = read_parquet_rows(medium_data, "labels")
    keep_rates = [
        np.mean(
            [
                rows_by_id[row["doc_id"]]["keep"]
                for row in labels
                if row["quality"] == quality
            ]
        )
        for quality in (0, 1)
    ]
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.99


def test_keeps_all_documents_in_high_quality_corpus(spark, small_data):
    high_quality_ids = {
        row["doc_id"]
        for row in read_parquet_rows(small_data, "labels")
        if row["quality"]
    }
    docs_df = make_documents_df(
        spark,
        [
            row["text"]
            for row in read_parquet_rows(small_data, "documents")
            if row["doc_id"] in high_quality_ids
        ],
    )
    assert score_quality(docs_df, train_quality_model(docs_df, max_examples=40)).filter(
        "keep"
    ).count() == len(high_quality_ids)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    scores_df = score_quality(docs_df, train_quality_model(docs_df))
    assert collect_doc_ids(
        scores_df.filter("quality_score BETWEEN 0 AND 1")
    ) == collect_doc_ids(docs_df)
    assert collect_doc_ids(scores_df.filter("quality_score = 0 AND NOT keep")) == [
        1,
        2,
        3,
        None,
    ]
    untrained_model = train_quality_model(make_documents_df(spark, []))
    assert (
        untrained_model.score("anything") == 0.5
        and score_quality(make_documents_df(spark, []), untrained_model).count() == 0
    )
