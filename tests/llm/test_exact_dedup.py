import hashlib
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from riskframe.llm import exact_dedup, queries
from riskframe.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from riskframe.llm.sql import EXACT_DUPLICATES_SQL
from riskframe.operators import joins
from tests.llm.support import (
    assert_no_python_udfs,
    make_edge_case_documents,
    collect_doc_ids,
    make_documents_df,
    physical_plan,
)
from tests.support import assert_matches_sql, assert_rows_equal


def make_skewed_texts() -> list[str | None]:
    texts = (
        ["hot"] * 1000 + ["warm"] * 151 + ["mild"] * 150 + [None, "", "Hot", "hot "] * 3
    )
    texts += [str(i % 1500) for i in range(3000 - len(texts))]
    random.Random(0).shuffle(texts)
    return texts


def test_query_matches_reference_sql(spark, medium_data):
    result_df = queries.exact_duplicates(spark, medium_data)
    assert_no_python_udfs(result_df)
    assert_matches_sql(result_df, EXACT_DUPLICATES_SQL, medium_data)


@pytest.mark.parametrize("heavy_share", [0.0001, 0.05, 1.0])
def test_result_is_independent_of_heavy_hitter_threshold(
    spark, small_data, heavy_share
):
    texts = make_skewed_texts()
    docs_df = make_documents_df(spark, texts).repartition(5)
    result_df = find_exact_duplicates(docs_df, heavy_share=heavy_share)
    assert_matches_sql(
        result_df, EXACT_DUPLICATES_SQL, small_data, documents=docs_df.toArrow()
    )
    max_id_by_text = {text or "": doc_id for doc_id, text in enumerate(texts)}
    assert collect_doc_ids(
        drop_exact_duplicates(docs_df, heavy_share=heavy_share)
    ) == sorted(max_id_by_text.values())


def test_heavy_hitters_are_exactly_the_digests_above_threshold(spark):
    digests_df = (
        make_documents_df(spark, make_skewed_texts())
        .repartition(7)
        .select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    )
    expected = [
        (hashlib.sha256(text).hexdigest(), row_count)
        for text, row_count in ((b"hot", 1000), (b"warm", 151))
    ]
    assert_rows_equal(find_heavy_hitters(digests_df, 0.05).drop("keep_id"), expected)


def test_heavy_hitters_are_deduplicated_before_shuffle(spark):
    plan = physical_plan(
        drop_exact_duplicates(make_documents_df(spark, make_skewed_texts()))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize(
    ("broadcast_bytes", "sorted_out"), [(2**26, [0, 2, 3, 5]), (0, [0, 1, 2, 3, 4, 5])]
)
def test_unique_texts_skip_shuffle_when_duplicates_fit_in_broadcast(
    spark, monkeypatch, broadcast_bytes, sorted_out
):
    dedup_spy = mock.Mock(wraps=exact_dedup._one_per_digest)
    monkeypatch.setattr(exact_dedup, "_one_per_digest", dedup_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    deduplicated_df = drop_exact_duplicates(
        make_documents_df(spark, ["a", "b", None, "a", "c", ""])
    )
    assert_no_python_udfs(deduplicated_df)
    assert (
        collect_doc_ids(deduplicated_df) == [1, 3, 4, 5]
        and collect_doc_ids(dedup_spy.call_args.args[0]) == sorted_out
    )


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_handles_edge_case_rows_and_empty_input(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = make_edge_case_documents(spark)
    empty_text_rows = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 6, None)]
    assert_rows_equal(
        find_exact_duplicates(docs_df).drop("text_sha256"),
        empty_text_rows + unique_rows + [(5, 5, 2, True)] * 2,
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema and collect_doc_ids(
        deduplicated_df.filter("row = 'mine'")
    ) == [2, 3, 4, 5, 6, None]
    assert (
        find_exact_duplicates(docs_df.limit(0)).count()
        == drop_exact_duplicates(docs_df.limit(0)).count()
        == 0
    )
