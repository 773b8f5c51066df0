import random
from datetime import datetime

import pytest

from riskframe.operators import history
from tests.support import as_tuples, assert_rows_equal, make_df

SCHEMA = "launch_id bigint, launch_date timestamp_ntz, rocket_family string, mission_success int"
VEHICLE_KEYS = {"vehicle": "rocket_family"}
OUTPUT_COLUMNS = (
    "launch_id",
    "vehicle_prior_flights",
    "vehicle_prior_success_rate",
    "vehicle_age_days",
)


def compute_track_records(spark, rows, **options):
    return history.with_history_features(
        make_df(spark, rows, SCHEMA), VEHICLE_KEYS, **options
    ).select(*OUTPUT_COLUMNS)


def test_history_features_use_only_prior_launches(spark, many_ranges):
    rows = [
        (month, datetime(2000, month, 1), "Lark", outcome)
        for month, outcome in enumerate([1, 0, 1, 1], 1)
    ]
    assert_rows_equal(
        compute_track_records(spark, rows),
        [(1, 0, 0.75, 0), (2, 1, 1.0, 31), (3, 2, 0.5, 60), (4, 3, 2 / 3, 91)],
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {"cold_start": 0.25},
            [(1, 0, 0.25, 0), (2, 1, 0.0, 0), (3, 0, 0.25, 0), (4, 0, 0.25, 0)],
        ),
        (
            {"cold_start": "prior", "strict": True},
            [(1, 0, 0.9, 0), (2, 0, 0.9, 0), (3, 0, 0.5, 0), (4, 0, 0.5, 0)],
        ),
    ],
)
def test_cold_start_with_tied_timestamps_and_null_outcomes(spark, options, expected):
    rows = [
        (1, datetime(2000, 1, 1), "Lark", 0),
        (2, datetime(2000, 1, 1), "Lark", 1),
        (3, datetime(2000, 2, 1), "lark", None),
        (4, datetime(2000, 3, 1), "lark", 1),
    ]
    assert_rows_equal(compute_track_records(spark, rows, **options), expected)


def test_strict_history_features_have_no_target_leakage(spark, many_ranges):
    rng = random.Random(3)
    cutoff = datetime(2000, 1, 10)
    rows = [
        (
            n,
            datetime(2000, 1, rng.randint(1, 20)),
            rng.choice("abcdef"),
            rng.randint(0, 1),
        )
        for n in range(100)
    ]
    flipped_rows = [(*row[:3], 1 - row[3]) if row[1] >= cutoff else row for row in rows]
    before, after = (
        set(
            as_tuples(
                compute_track_records(spark, launches, strict=True, cold_start="prior")
            )
        )
        for launches in (rows, flipped_rows)
    )
    changed_ids = {row[0] for row in before - after}
    assert changed_ids and all(rows[launch_id][1] > cutoff for launch_id in changed_ids)


def test_rejects_unknown_cold_start_strategy(spark):
    with pytest.raises(ValueError, match="cold_start"):
        compute_track_records(spark, [], cold_start="future")


def test_order_violations_compare_adjacent_rows(spark, many_ranges):
    minute_by_id = {1: 10, 5: 10, 6: 3, 9: 4, 20: 30, 21: 29}
    launches_df = make_df(
        spark,
        [
            (n, datetime(1960, 1, 1, 0, minute), "Lark", 1)
            for n, minute in minute_by_id.items()
        ],
        SCHEMA,
    )
    violations_df = history.find_order_violations(launches_df).select(
        "launch_id", "previous_launch_id", "minutes_back"
    )
    assert_rows_equal(violations_df, [(6, 5, 7), (21, 20, 1)])
