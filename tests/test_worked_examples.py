"""Test queries against hand-calculated expected values on a small synthetic dataset."""

import json
from datetime import date, datetime

import pytest

from riskframe.plans.catalog import all_queries
from riskframe.session import in_parallel
from riskframe.sources import schemas
from tests.support import (
    assert_rows_equal,
    make_raw_launch,
    build_weather_response,
    write_parquet,
)

NOON = datetime(2021, 1, 1, 12)


def build_launch_row(
    launch_id: int, launch_date: str, family: str, status: str | None
) -> dict:
    location = {"Lark": "P1, Base, Land", "Wren": "P2, Field, Isle"}[family]
    return make_raw_launch(launch_id, launch_date, location, status) | {
        "detail": f"{family} | cargo"
    }


def build_leaf_row(
    leaf_id: int, tree_id: int, feature: str, op: str, threshold: float, value: float
) -> tuple:
    return leaf_id, 0, tree_id, [(feature, op, threshold, None, op == "<=")], value


# Lark launches daily from 1 to 11 January 1999 and fails on the 2nd and 3rd. Wren has two launches with the same
# timestamp in 2001, and the second fails. Each family has one additional launch with no outcome yet.
# The model averages two trees: one returns 1.0 if the vehicle's prior success rate is above 0.75 (otherwise 0.5),
# and the other returns 0.9 if the wind speed is at most 50 km/h (otherwise 0.3).
TABLES = {
    "raw_launches": [
        *(
            build_launch_row(
                n, f"Jan {n:02d}, 1999", "Lark", "Failure" if n in (2, 3) else "Success"
            )
            for n in range(1, 12)
        ),
        build_launch_row(12, "Jan 01, 2001", "Wren", "Success"),
        build_launch_row(13, "Jan 01, 2001", "Wren", "Partial Failure"),
        build_launch_row(14, "Jan 05, 1999", "Lark", None),
        build_launch_row(15, "Jan 01, 2001", "Wren", None),
    ],
    "capacity_patterns": [(1, "Lark", 3000), (2, "Wren", 3001)],
    "facilities": [(1, "Base", 1.0, 2.0)],
    "weather_files": [
        (
            "Base_1999s.json",
            json.dumps([{"date": "1999-01-05", "wind_speed_max_kmh": 60}]),
        )
    ],
    "weather_responses": [
        (1, "Field", 2001, 2001, NOON, 200, build_weather_response({"2001-01-01": 7}))
    ],
    "scenarios": [
        {"scenario_id": 1},
        {"scenario_id": 2, "base_id": 1, "wind_speed_max_kmh": 51.0, "decade": 2020},
        {"scenario_id": 3, "base_id": 99},
    ],
    "forecasts": [
        (1, 1, "m", NOON, 0.9, 1),
        (1, 1, "m", NOON, 0.9, 1),
        (2, 2, "m", NOON, 0.7, 0),
        (3, 4, "m", NOON, 0.7, 1),
        (4, 13, "m", NOON, 0.2, 0),
        (5, 5, "m", NOON, 1.5, 1),
    ],
    "model_leaves": [
        build_leaf_row(1, 0, "vehicle_prior_success_rate", ">", 0.75, 1.0),
        build_leaf_row(2, 0, "vehicle_prior_success_rate", "<=", 0.75, 0.5),
        build_leaf_row(3, 1, "wind_speed_max_kmh", "<=", 50, 0.9),
        build_leaf_row(4, 1, "wind_speed_max_kmh", ">", 50, 0.3),
    ],
    "model_knots": [(0, 0.0, 0.0), (0, 1.0, 1.0)],
}

# Query name -> (filter condition, columns to select, expected rows).
CASES = {
    "score_upcoming": (
        "true",
        "launch_id rocket_family_grouped vehicle_prior_flights vehicle_prior_success_rate risk_score_0_100",
        [(14, "Lark", 4, 0.5, 60.0), (15, "other", 0, 10 / 13, 5.0)],
    ),
    "contrast_scenarios": (
        "true",
        "scenario_id inputs_changed risk_change risk_band",
        [(2, 1, 30.0, "High")],
    ),
    "score_scenario_grid": (
        "wind_kmh IN (40, 60) AND vehicle_rate_pct <= 80",
        "scenario_id wind_kmh vehicle_rate_pct risk_score_0_100",
        [(1, 40, 50, 30.0), (1, 40, 80, 5.0), (1, 60, 50, 60.0), (1, 60, 80, 35.0)],
    ),
    # Launches 1, 2, 10, 11, 12 and 13 have a prior success rate above 0.75, and launch 5 has wind above 50 km/h.
    "risk_band_backtest": (
        "true",
        "decade risk_band launches failures flagged caught",
        [
            (1990, "Low", 4, 1, 0, 0),
            (1990, "High", 6, 1, 6, 1),
            (1990, "Critical", 1, 0, 1, 0),
            (2000, "Low", 2, 1, 0, 0),
        ],
    ),
    "missing_chunks": (
        "true",
        "site_key chunk_start reason stored_until",
        [("Base", 1999, "short", date(1999, 1, 5))],
    ),
    "enrich_weather_all_sites": (
        "launch_id IN (4, 5, 12)",
        "launch_id site_key weather_available wind_speed_max_kmh",
        [(4, "Base", False, None), (5, "Base", True, 60.0), (12, "Field", True, 7.0)],
    ),
    "eda_report": (
        "section IN ('status', 'year', 'family')",
        "label rank launches success_rate",
        [
            ("Success", 1, 10, None),
            ("Failure", 2, 2, None),
            ("Partial Failure", 3, 1, None),
            ("1999", 1, 11, 9 / 11),
            ("2001", 2, 2, 0.5),
            ("Lark", 1, 11, 9 / 11),
            ("Wren", 2, 2, 0.5),
        ],
    ),
    "historical_dashboard": (
        "true",
        "label rank launches",
        [
            ("1990", 1, 11),
            ("Land", 1, 11),
            ("Lark", 1, 11),
            ("Small (<3t)", 1, 11),
            ("Medium (3-10t)", 2, 2),
        ],
    ),
    "pick_rows": (
        "selection != 'first'",
        "selection launch_id",
        [
            ("spot", 1),
            ("spot", 13),
            *(("youngest", launch_id) for launch_id in (1, 2, 3, 12, 13)),
        ],
    ),
    "threshold_sweep": (
        "min_count <= 15",
        "min_count families_kept coverage",
        [(10, 1, 11 / 13), (15, 0, 0.0)],
    ),
    # Without data leakage, the prior success rate defaults to 0.9 for launch 1 and is 9/11 for both Wren launches.
    # The standard calculation gives 10/13, 10/13 and 1, respectively.
    "leakage_audit": (
        "kind = 'vehicle'",
        "cold_start_rows same_time_rows mean_abs_gap max_abs_gap",
        [(2, 1, (0.9 - 10 / 13 + 9 / 11 - 10 / 13 + 2 / 11) / 13, 2 / 11)],
    ),
    "metrics_by_family": (
        "true",
        "rocket_family_grouped forecasts brier_score roc_auc",
        [("Lark", 3, (0.01 + 0.49 + 0.09) / 3, 0.75), ("other", 1, 0.04, None)],
    ),
    "calibration_curve": (
        "true",
        "bin forecasts fraction_of_positives",
        [(0, 1, 0.0), (3, 2, 0.5), (9, 1, 1.0)],
    ),
    "pr_curve": (
        "true",
        "point_no precision recall",
        [(0, 1.0, 0.0), (1, 1.0, 0.5), (2, 2 / 3, 1.0), (3, 0.5, 1.0)],
    ),
    "classification_report": (
        "line = 'Failure'",
        "rule precision recall f1 accuracy",
        [("default", 1.0, 0.5, 2 / 3, 0.75), ("operating", 2 / 3, 1.0, 0.8, 0.75)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    data_dir = tmp_path_factory.mktemp("worked")
    for table, rows in TABLES.items():
        write_parquet(
            data_dir / f"{table}.parquet", rows, getattr(schemas, table.upper())
        )

    def make_query_task(name: str):
        condition, columns, _ = CASES[name]
        return (
            lambda: all_queries()[name](spark, str(data_dir))
            .filter(condition)
            .select(*columns.split())
            .toArrow()
        )

    return dict(zip(CASES, in_parallel(spark, map(make_query_task, CASES))))


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name], CASES[name][2])
