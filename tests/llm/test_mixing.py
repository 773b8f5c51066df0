from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import pfair, queries
from riskframe.llm.mixing import mix_sources, schedule_sources, compute_integer_quotas
from riskframe.operators import joins
from tests.llm.support import (
    make_edge_case_documents,
    collect_doc_ids,
    read_parquet_rows,
)
from tests.support import make_df

CORPUS_SCHEMA = "doc_id long, source string"
QUOTAS = st.lists(st.sampled_from([1, 1, 1, 2, 3, 7, 40, 87]), min_size=1, max_size=9)


def make_corpus(spark, source_sizes: dict[str | None, int]):
    return make_df(spark, enumerate(Counter(source_sizes).elements()), CORPUS_SCHEMA)


def assert_proportional_order(source_order: list, weights: dict) -> None:
    block_counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(source_order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - Fraction(weight * num_slots, total_weight)) < 1
            for name, weight in weights.items()
        )


@settings(database=None, deadline=None)
@given(QUOTAS)
def test_absolute_lag_stays_below_one_block_per_source(quotas):
    source_by_slot = {
        assignment.slot: assignment.number
        for assignment in pfair.schedule_segment(quotas, 0, sum(quotas))
    }
    assert_proportional_order(
        [source_by_slot[slot] for slot in range(sum(quotas))] * 2,
        dict(enumerate(quotas)),
    )


@settings(database=None, deadline=None, max_examples=500)
@given(QUOTAS, st.integers(1, 40))
def test_concatenated_segments_match_sequential_schedule(quotas, segment_length):
    assignments, backlog = [], set()
    for start in range(0, sum(quotas), segment_length):
        end = start + segment_length
        assignments += pfair.schedule_segment(quotas, start, end, backlog)
        backlog = pfair.advance_backlog(
            quotas,
            start,
            end,
            backlog,
            set(pfair.find_pending_sources(quotas, start, end)),
        )
    assert assignments == list(pfair.schedule_segment(quotas, 0, end))


def test_distributed_slot_table_matches_sequential_schedule(spark):
    quotas = [1, 977, 3, 10**3, 41, 2, 311]
    slots_df = pfair.build_slot_table(spark, quotas, 2000, stretch_slots=37)
    assert slots_df.orderBy("slot").collect() == list(
        pfair.schedule_segment(quotas, 0, 2000)
    )


def test_tiny_source_is_scheduled_in_large_mix(spark):
    docs_df = spark.range(250_001).selectExpr(
        "id AS doc_id", "IF(id = 0, 'tiny', IF(id % 3 = 0, 'a', 'b')) AS source"
    )
    selected_df = schedule_sources(docs_df, block_size=1).filter("selected")
    assert selected_df.selectExpr("count(DISTINCT slot)", "max(slot)").first() == (
        250_001,
        250_000,
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_long_period_weights_are_met_exactly(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    weights = {"a": 2**0.5, "b": 1, "c": 1e-30}
    rows = schedule_sources(
        make_corpus(spark, {"a": 100, "b": 200, "c": 3}), weights, block_size=1
    ).collect()
    slots, source_order = zip(
        *sorted((row.slot, row.source) for row in rows if row.selected)
    )
    assert (
        len(rows) == 303
        and source_order.count("a") == 100
        and slots == tuple(range(len(slots)))
    )
    assert_proportional_order(
        source_order,
        {source: Fraction(str(weight)) for source, weight in weights.items()},
    )


def test_schedule_matches_reference_until_a_source_is_exhausted(spark, many_ranges):
    source_sizes = {None: 100, "books": 90, "code": 200, "web": 2000}
    weights = {None: 1, "books": 1, "code": 2, "web": 9}
    docs_df = make_corpus(spark, {**source_sizes, "unlisted": 5})
    rows = schedule_sources(docs_df, {**weights, "absent": 4}, block_size=4).collect()

    expected, block_counts = {}, Counter()
    for slot in range(10**6):
        eligible_sources = [
            source
            for source, weight in weights.items()
            if block_counts[source] * 13 // weight <= slot
        ]
        source = min(
            eligible_sources,
            key=lambda source: -(-(block_counts[source] + 1) * 13 // weights[source]),
        )
        if block_counts[source] * 4 >= source_sizes[source]:
            break
        expected[source, block_counts[source]] = slot
        block_counts[source] += 1
    assert {
        (row.source, row.block): row.slot for row in rows if row.selected
    } == expected
    assert_proportional_order([source for source, _ in expected], weights)
    assert all(
        row.release <= row.slot < row.deadline
        for row in rows
        if row.source != "unlisted"
    )
    assert {
        (row.slot, row.target_weight) for row in rows if row.source == "unlisted"
    } == {(None, 0.0)}
    assert sorted(row.offset for row in rows if row.source == "web") == list(
        range(2000)
    )
    assert sorted(rows) == sorted(
        schedule_sources(docs_df.repartition(7), weights, block_size=4).collect()
    )


def test_block_size_can_be_measured_in_tokens(spark):
    rows = [(doc_id, "long", 50) for doc_id in range(100)] + [
        (doc_id, "short", 5) for doc_id in range(100, 500)
    ]
    docs_df = make_df(
        spark, [*rows, (500, "short", None)], f"{CORPUS_SCHEMA}, tokens int"
    )
    mixed_df = mix_sources(
        docs_df, {"long": 0.5, "short": 0.5}, size="tokens", block_size=100
    )
    assert dict(mixed_df.groupBy("source").sum("tokens").collect()) == {
        "long": 2100,
        "short": 2000,
    }


def test_default_weights_downsample_only_the_dominant_source(spark):
    mixed_rows = mix_sources(
        make_corpus(spark, {"hot": 700, "a": 100, "b": 100, "c": 99, "d": 1}),
        block_size=1,
    ).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    # The dominant source is capped at twice the mean source size per period, and also gets the next period's first two slots.
    assert source_counts == {"hot": 400 + 2, "a": 100, "b": 100, "c": 99, "d": 1}
    assert [row.slot for row in mixed_rows] == list(range(len(mixed_rows)))


def test_weights_reduce_to_smallest_exact_integer_quotas():
    assert compute_integer_quotas({"a": 0.7, "b": 0.2, "c": 0.1, "d": 0}) == {
        "a": 7,
        "b": 2,
        "c": 1,
    }
    assert compute_integer_quotas({"a": 1, "b": 1e-9}) == {"a": 10**9, "b": 1}
    with pytest.raises(ValueError, match="negative"):
        compute_integer_quotas({"a": -1})


def test_query_schedules_each_document_exactly_once(spark, small_data):
    rows = queries.source_schedule(spark, small_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        row["doc_id"] for row in read_parquet_rows(small_data, "documents")
    )
    assert len({(row.slot, row.offset) for row in rows}) == len(rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    mixed_df = mix_sources(docs_df.selectExpr("*", "'mine' AS Slot"))
    assert mixed_df.columns == [*docs_df.columns, "slot", "offset"] and collect_doc_ids(
        mixed_df
    ) == collect_doc_ids(docs_df)
    assert (
        mix_sources(docs_df.limit(0)).count()
        == mix_sources(docs_df, {"absent": 1}).count()
        == 0
    )
