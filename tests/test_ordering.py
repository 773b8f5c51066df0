import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskframe.operators import ordering
from tests.support import assert_rows_equal, make_df

SCHEMA = "id bigint, time timestamp_ntz, a string, b int, value int"
RUNNING_AGGREGATES = {
    "a_sum": ordering.sum_before("value", "a"),
    "a_min": ordering.min_before("value", "a"),
    "a_rows": ordering.count_overall("a"),
    "ab_max": ordering.max_before("value", "a", "b"),
    "b_sum": ordering.sum_before("b", "b"),
    "position": ordering.count_before(),
}


def generate_skewed_rows(count: int) -> list[tuple]:
    """Generate rows where about half share a timestamp and about half share a key. Keys and values can be null."""
    rng = random.Random(1)
    start = datetime(1969, 12, 31, 23, 59, 59, 999950)
    return [
        (
            row_id,
            start + timedelta(microseconds=rng.choice([40, rng.randrange(100)])),
            rng.choice(["hot", rng.choice(["", "x", "y", None])]),
            rng.choice([1, 2, None]),
            rng.choice([-3, 0, 5, None]),
        )
        for row_id in rng.sample(range(10 * count), count)
    ]


def compute_reference_aggregates(rows: list[tuple], sort_key) -> list[tuple]:
    result = []
    for row in rows:
        preceding = [other for other in rows if sort_key(other) < sort_key(row)]
        a_values = [
            other[4]
            for other in preceding
            if other[2] == row[2] and other[4] is not None
        ]
        ab_values = [
            other[4]
            for other in preceding
            if other[2:4] == row[2:4] and other[4] is not None
        ]
        b_values = [other[3] or 0 for other in preceding if other[3] == row[3]]
        a_count = sum(other[2] == row[2] for other in rows)
        a_min = min(a_values, default=None)
        ab_max = max(ab_values, default=None)
        result.append(
            (*row, sum(a_values), a_min, a_count, ab_max, sum(b_values), len(preceding))
        )
    return result


@pytest.fixture(params=[1, 64])
def ranges(request, monkeypatch):
    monkeypatch.setattr(ordering, "TARGET_RANGE_ROWS", 320 // request.param)


def test_running_aggregates_match_reference(spark, ranges):
    rows = generate_skewed_rows(320)
    result_df = ordering.with_running_aggregates(
        make_df(spark, rows, SCHEMA), ["time", "id"], RUNNING_AGGREGATES
    )
    assert_rows_equal(
        result_df, compute_reference_aggregates(rows, lambda row: (row[1], row[0]))
    )


def test_strict_running_aggregates_exclude_tied_timestamps(spark, ranges):
    rows = generate_skewed_rows(320)
    result_df = ordering.with_strict_running_aggregates(
        make_df(spark, rows, SCHEMA), "time", "id", RUNNING_AGGREGATES
    )
    assert_rows_equal(result_df, compute_reference_aggregates(rows, lambda row: row[1]))


@pytest.mark.parametrize("strict", [False, True])
def test_skewed_keys_and_timestamps_are_partitioned_evenly(spark, many_ranges, strict):
    df = make_df(spark, generate_skewed_rows(8000), SCHEMA)
    aggregates = {"before": ordering.count_before("a")}
    if strict:
        result_df = ordering.with_strict_running_aggregates(
            df, "time", "id", aggregates
        )
    else:
        result_df = ordering.with_running_aggregates(df, ["time", "id"], aggregates)
    partitions = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("before"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < 8000 / 4


def test_timezone_aware_timestamps_stay_ordered_across_dst_end(spark):
    rows = [
        (n, datetime(2020, 11, 1, 8, 30, tzinfo=UTC) + timedelta(minutes=30 * n))
        for n in range(3)
    ]
    df = make_df(spark, rows, "id int, time timestamp")
    result_df = ordering.with_strict_running_aggregates(
        df, "time", "id", {"before": ordering.count_before()}
    )
    assert_rows_equal(result_df.drop("time"), [(0, 0), (1, 1), (2, 2)])


def test_empty_input_returns_empty_result(spark, many_ranges):
    assert ordering.with_running_aggregates(
        make_df(spark, [], SCHEMA), ["time", "id"], RUNNING_AGGREGATES
    ).isEmpty()


def test_ranks_follow_code_point_order(spark, many_ranges):
    words = ["", '"quoted"', "Zebra", "apple", "back\\slash", "é", "～", "\U0001f6f0"]
    ranked_df = ordering.with_rank(
        make_df(spark, [(word,) for word in reversed(words)], "word string"), ["word"]
    )
    assert_rows_equal(ranked_df, [(word, rank) for rank, word in enumerate(words, 1)])
