"""Tests for model review jobs: batch scoring, input drift and scenario validation."""

import functools
import math

import pytest

from riskframe.jobs import scoring
from riskframe.operators.drift import input_drift
from riskframe.plans.sql import load_sql
from riskframe.sources import schemas
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_raw_launch,
    write_parquet,
)


def test_batch_scoring_matches_sql(spark, small_data, small_features, tmp_path):
    scores = scoring.score_batch(spark, small_features, small_data, tmp_path)
    assert_matches_sql(scores, load_sql("score_batch"), small_data)


def test_input_drift_matches_expected_metrics(spark, many_ranges):
    train = [("a", 1.0), ("a", 2.0), ("", 2.0), ("b", 4.0), (None, None)]
    test = [
        ("a", 0.0),
        ("c", 3.0),
        ("c", 4.0),
        ("A", 5.0),
        (None, 5.0),
        (None, math.nan),
    ]
    rows = [("train", *row, 1) for row in train] + [
        ("test", *row, None) for row in test
    ]
    df = make_df(spark, rows, "split string, kind string, size double, old int")
    expected = [
        ("kind", 4, 4, 1, 2, 0.75, 3),
        ("size", 4, 5, 1, 1, 3 / 4 - 1 / 5, 3),
        ("old", 5, 0, 0, 6, None, None),
    ]
    assert_rows_equal(input_drift(df, ["kind"], ["size", "old"]), expected)
    assert_rows_equal(
        input_drift(df.limit(0), ["kind"], []), [("kind", 0, 0, 0, 0, None, None)]
    )


def test_screening_preserves_valid_scenarios_and_quarantines_invalid(spark, tmp_path):
    launches = [
        make_raw_launch(n, "Jan 01, 2000", "Pad, Land" if n < 10 else "Rare, Isle")
        for n in range(19)
    ]
    cases = [
        (
            {
                "country_grouped": "Land",
                "launch_site_grouped": "other",
                "decade": 1960,
                "temp_max_c": math.nan,
            },
            "",
        ),
        (
            {
                "weather_available": True,
                "temp_max_c": -20.0,
                "country_prior_flights": 10**12,
            },
            "",
        ),
        (
            {"country_grouped": "land", "launch_site_grouped": "Rare"},
            "launch_site_grouped,country_grouped",
        ),
        (
            {"decade": 1995, "vehicle_prior_flights": 301},
            "vehicle_prior_flights,decade",
        ),
        (
            {"wind_speed_max_kmh": 5.0, "temp_max_c": 99.0},
            "wind_speed_max_kmh,temp_max_c",
        ),
    ]
    rows = [
        {"scenario_id": i, "remark": f"case {i}", **case[0]}
        for i, case in enumerate(cases)
    ]
    scenarios = write_parquet(
        tmp_path / "in", rows, schemas.columns(schemas.SCENARIOS, remark="string")
    )
    raw_log = write_parquet(tmp_path / "raw", launches, schemas.RAW_LAUNCHES)
    result_df = scoring.screen_scenarios(
        spark, scenarios, raw_log, tmp_path / "accepted", tmp_path / "quarantine"
    )
    assert_rows_equal(
        result_df.select("scenario_id", "faulty_inputs"),
        enumerate(errors for _, errors in cases),
    )
    submitted, accepted, quarantined = (
        spark.read.parquet(str(tmp_path / n)) for n in ("in", "accepted", "quarantine")
    )
    assert accepted.count() == 2 and accepted.exceptAll(submitted).isEmpty()
    assert_rows_equal(
        quarantined.select("remark", "faults"), [(f"case {i}", 2) for i in (2, 3, 4)]
    )
