import itertools
import math
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from riskframe.operators import calibration, joins, metrics
from riskframe.operators.metrics import Scored
from riskframe.plans import evaluation
from riskframe.plans.sql import load_sql
from riskframe.sources import schemas
from tests.support import (
    as_tuples,
    assert_rows_equal,
    make_df,
    pairwise_auc,
    run_sql,
    write_parquet,
)

SCHEMA = (
    "launch_id bigint, model string, success_probability double, mission_success int"
)


def build_scored(spark, groups: dict[str, list[tuple[float, int]]]) -> Scored:
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    return Scored(
        make_df(
            spark, [(launch_id, *row) for launch_id, row in enumerate(rows)], SCHEMA
        ),
        ["model"],
    )


def generate_edge_case_groups() -> dict[str, list[tuple[float, int]]]:
    rng = random.Random(11)

    def sample_calibrated_pairs(scores) -> list[tuple[float, int]]:
        return [(score, int(rng.random() < score)) for score in scores]

    return {
        "smooth": sample_calibrated_pairs(rng.random() for _ in range(150)),
        "tied": sample_calibrated_pairs(
            rng.choice([0.0, 0.24, 0.5, 0.76, 0.76, 1.0]) for _ in range(101)
        ),
        "narrow": [
            (0.9 + score * 1e-7, outcome)
            for score, outcome in sample_calibrated_pairs(
                rng.random() for _ in range(60)
            )
        ],
        "tiny": [
            (score * 1e-20, outcome)
            for score, outcome in sample_calibrated_pairs(
                rng.random() for _ in range(20)
            )
        ],
        "separable": [(n / 40, int(n > 3)) for n in range(40)],
        "reversed": [(n / 20, int(n < 9)) for n in range(20)],
        "constant": [(0.7, n % 2) for n in range(9)],
        "flawless": [(rng.random(), 1) for _ in range(7)],
        "hopeless": [(rng.random(), 0) for _ in range(3)],
        "": [(0.4, 1)],
    }


@pytest.fixture(scope="module")
def odd_forecasts(tmp_path_factory) -> str:
    """Return a data directory of forecasts with tied scores, single-class models, duplicates and invalid rows."""
    groups = generate_edge_case_groups() | {
        "unusable": [
            (math.nan, 1),
            (None, 1),
            (1.5, 1),
            (-0.1, 0),
            (0.5, -1),
            (0.5, None),
        ]
    }
    forecasts = [(name, *pair) for name, group in groups.items() for pair in group]
    rows = [
        (n, n, name, datetime(2000, 1, 1 + n * 7 % 28), p, outcome)
        for n, (name, p, outcome) in enumerate(forecasts)
    ]
    data_dir = tmp_path_factory.mktemp("forecasts")
    write_parquet(data_dir / "forecasts.parquet", rows + rows[::3], schemas.FORECASTS)
    return str(data_dir)


def load_scores_by_model(data_dir: str) -> dict[str, list[tuple[float, int]]]:
    sql = f"SELECT model_name, p_success, outcome FROM ({load_sql('usable_forecasts')}) ORDER BY issued_at, forecast_id"
    groups = defaultdict(list)
    for name, *pair in as_tuples(run_sql(sql, data_dir)):
        groups[name].append(tuple(pair))
    return groups


def test_metrics_match_hand_computed_values(spark):
    scored = Scored(
        build_scored(spark, {"m": [(0.9, 1), (0.6, 1), (0.65, 0), (0.2, 0)]}).rows
    )
    assert_rows_equal(
        metrics.compute_ranking_metrics(scored), [(4, 2, 0.75, 0.158125, 5 / 6, 5 / 6)]
    )
    assert_rows_equal(
        metrics.best_threshold(metrics.compute_operating_points(scored)),
        [(0.35, 2 / 3, 1.0, 0.8, 4 / 3)],
    )


def compute_reference_isotonic_fit(
    pairs: list[tuple[float, int]],
) -> dict[float, float]:
    """Compute the isotonic fit at each score as the max-min of mean outcomes over the intervals containing it."""
    scores = sorted({score for score, _ in pairs})
    cum_counts = [
        0,
        *itertools.accumulate(sum(score == x for score, _ in pairs) for x in scores),
    ]
    cum_successes = [
        0,
        *itertools.accumulate(
            sum(outcome for score, outcome in pairs if score == x) for x in scores
        ),
    ]
    return {
        x: max(
            min(
                (cum_successes[k] - cum_successes[j]) / (cum_counts[k] - cum_counts[j])
                for k in range(i + 1, len(cum_counts))
            )
            for j in range(i + 1)
        )
        for i, x in enumerate(scores)
    }


@pytest.fixture(params=["small", "large"])
def map_size(request, monkeypatch, many_ranges):
    if request.param == "large":
        monkeypatch.setattr(calibration, "MAX_MERGE_BLOCKS", 16)
        monkeypatch.setattr(calibration, "MAX_SHIPPED_KNOTS", 1)


def test_batched_isotonic_fit_matches_reference(spark, map_size, odd_forecasts):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    groups = load_scores_by_model(odd_forecasts)
    reference_fits = {
        name: compute_reference_isotonic_fit(pairs) for name, pairs in groups.items()
    }
    expected = [
        (name, score, reference_fits[name][score])
        for name, pairs in groups.items()
        for score, _ in pairs
    ]
    assert_rows_equal(
        evaluation.calibrate_isotonic(session, odd_forecasts).drop("forecast_id"),
        expected,
    )


def test_isotonic_fit_on_nearly_monotonic_data_is_exact_with_bounded_blocks_per_task(
    spark, monkeypatch
):
    session = spark.newSession()
    original_pooler = calibration._pooler
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 8)

    def make_size_checked_pooler(by: list[str]):
        pool = original_pooler(by)
        return lambda blocks: (
            pool(blocks)
            if len(blocks) <= 8
            else pytest.fail("a task got too many blocks")
        )

    monkeypatch.setattr(calibration, "MAX_MERGE_BLOCKS", 8)
    monkeypatch.setattr(calibration, "_pooler", make_size_checked_pooler)
    pairs = [
        (step / 40, int(row < step)) for step in range(40) for row in range(40)
    ] + [(1.0, 0)] * 50
    reference_fit = compute_reference_isotonic_fit(pairs)
    knots = dict(
        as_tuples(
            calibration.fit_isotonic(build_scored(session, {"m": pairs})).drop("model")
        )
    )
    assert len(knots) > 24 and np.interp(
        list(reference_fit), *zip(*sorted(knots.items()))
    ) == pytest.approx(list(reference_fit.values()))


def test_new_scores_are_interpolated_and_clipped(spark, map_size):
    knots = calibration.fit_isotonic(
        build_scored(
            spark, {"m": [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (0.4, 0), (0.8, 1)]}
        )
    )
    new_scores = build_scored(
        spark,
        {
            "m": [(score, 1) for score in (0.0, 0.15, 0.3, 0.6, 1.0)],
            "unfitted": [(0.5, 1)],
        },
    )
    calibrated_df = calibration.apply_knots(new_scores, knots).select(
        "launch_id", calibration.CALIBRATED
    )
    assert_rows_equal(calibrated_df, enumerate([0.0, 0.25, 0.5, 0.75, 1.0, None]))


def test_sigmoid_fit_converges_to_zero_gradient(spark, odd_forecasts):
    fitted = {
        row[1:3]: row[3]
        for row in as_tuples(evaluation.calibrate_sigmoid(spark, odd_forecasts))
    }
    for name, pairs in load_scores_by_model(odd_forecasts).items():
        scores, outcomes = np.array(pairs).T
        successes = outcomes.sum()
        failures = (1 - outcomes).sum()
        probabilities = np.array([fitted[name, score] for score in scores])
        residuals = probabilities - np.where(
            outcomes, (successes + 1) / (successes + 2), 1 / (failures + 2)
        )
        design_matrix = np.column_stack(
            [np.ones(len(scores)), (scores - scores.min()) / (np.ptp(scores) or 1)]
        )
        log_odds = np.log(probabilities / (1 - probabilities))
        assert np.abs(residuals @ design_matrix).max() < 1e-7, name
        assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[
            0
        ] == pytest.approx(log_odds, abs=1e-6), name


def test_sigmoid_calibration_works_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    scored = build_scored(
        spark, {"two scores": [(0.2, 0), (0.8, 1)], "one class": [(0.1, 1), (0.9, 1)]}
    )
    calibrated_df = calibration.apply_sigmoid(scored, calibration.fit_sigmoid(scored))
    assert_rows_equal(
        calibrated_df.select("launch_id", calibration.CALIBRATED),
        enumerate([1 / 3, 2 / 3, 0.75, 0.75]),
    )


def test_holdout_metrics_match_reference_fit(spark, many_ranges, odd_forecasts):
    expected = []
    for name, pairs in load_scores_by_model(odd_forecasts).items():
        train_size = 4 * len(pairs) // 5
        if train_size:
            reference_fit, (raw_scores, outcomes) = (
                compute_reference_isotonic_fit(pairs[:train_size]),
                np.array(pairs[train_size:]).T,
            )
            raw_and_calibrated = raw_scores, np.interp(
                raw_scores, list(reference_fit), list(reference_fit.values())
            ).round(9)
            brier_scores = (
                float(np.mean((scores - outcomes) ** 2))
                for scores in raw_and_calibrated
            )
            expected.append(
                (
                    name,
                    train_size,
                    len(raw_scores),
                    *(pairwise_auc(scores, outcomes) for scores in raw_and_calibrated),
                    *brier_scores,
                )
            )
    assert_rows_equal(
        evaluation.calibration_holdout_check(spark, odd_forecasts), expected
    )


@pytest.mark.parametrize("data", ["odd_forecasts", "medium_data"])
def test_approx_calibration_curve_has_near_decile_edges_and_exact_bin_stats(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    groups = load_scores_by_model(data_dir)
    curve = evaluation.approx_calibration_curve(spark, data_dir).collect()
    assert sum(row.forecasts for row in curve) == sum(map(len, groups.values()))
    for row in curve:
        scores, outcomes = np.array(groups[row.model_name]).T
        assert (row.lower_edge is None, row.upper_edge is None) == (
            row.bin == 0,
            row.bin == 9,
        )
        lower = -1 if row.bin == 0 else row.lower_edge
        upper = 2 if row.bin == 9 else row.upper_edge
        in_bin = (scores > lower) & (scores <= upper)
        assert row[-3:] == pytest.approx(
            (in_bin.sum(), scores[in_bin].mean(), outcomes[in_bin].mean())
        )
        rank_tolerance = 0.002 * len(scores) + 1
        assert (
            (scores < upper).sum() - rank_tolerance
            <= (row.bin + 1) * len(scores) / 10
            <= (scores <= upper).sum() + rank_tolerance
        )
