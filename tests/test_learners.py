import functools
import random

import numpy as np
import pytest

from riskframe.config import INPUT_DEFAULTS, INPUT_TYPES, LABEL_COL, PROBABILITY_COL
from riskframe.ml import encoding
from riskframe.ml.calibrated import CalibratedAverage
from riskframe.ml.leaves import Condition, Leaf
from riskframe.ml.store import load_model, save_model
from riskframe.ml.tree_model import TreeModel
from riskframe.operators.attribution import Explainer
from riskframe.sources import schemas
from riskframe.sources.tables import stage
from tests.support import as_tuples, assert_rows_equal, make_df

SCHEMA = schemas.columns(
    launch_id="bigint", position="bigint", mission_success="int", **INPUT_TYPES
)


def generate_synthetic_launches(
    num_rows: int, families: list[str | None]
) -> list[dict]:
    """Generate launches where high wind, a low prior success rate or an empty family name makes failure more likely."""
    rng, rows = random.Random(num_rows), []
    for launch_id in range(num_rows):
        family = rng.choice(families)
        prior_success_rate = rng.uniform(0.5, 1)
        wind_speed = rng.choice([None, rng.uniform(0, 60), rng.uniform(0, 60)])
        success_probability = (
            0.99
            - 0.3 * (family == "")
            - 0.3 * ((wind_speed or 0) > 45)
            - 0.3 * (prior_success_rate < 0.6)
        )
        overrides = {
            "rocket_family_grouped": family,
            "vehicle_prior_success_rate": prior_success_rate,
            "vehicle_age_days": rng.randrange(20000),
            "decade": rng.randrange(1950, 2030, 10),
            "wind_speed_max_kmh": wind_speed,
            LABEL_COL: int(rng.random() < success_probability),
        }
        rows.append(
            INPUT_DEFAULTS | overrides | {"launch_id": launch_id, "position": launch_id}
        )
    return rows


@pytest.fixture(scope="module")
def training(spark):
    return stage(
        make_df(
            spark,
            generate_synthetic_launches(1500, ["", "Lark", "lark", "Wren"]),
            SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def unseen(spark):
    return stage(
        make_df(
            spark,
            generate_synthetic_launches(1000, ["", "Lark", "Never seen", None]),
            SCHEMA,
        )
    )


def predictions(model, df) -> np.ndarray:
    return np.array(
        as_tuples(model.transform(df).select(PROBABILITY_COL, LABEL_COL)), dtype=float
    ).T


def test_forests_over_knot_limit_load_as_calibrated_average_with_same_scores(
    spark, unseen, tmp_path, monkeypatch
):
    leaf_values = {"<=": 0.23, ">": 0.81}
    leaves = [
        Leaf(forest_id, 0, (Condition("decade", op, 1990.0),), value)
        for forest_id in (3, 7)
        for op, value in leaf_values.items()
    ]
    original_model = TreeModel(
        leaves,
        {
            forest_id: [(step / 10, (step / 10) ** forest_id) for step in range(11)]
            for forest_id in (3, 7)
        },
    )
    save_model(spark, original_model, tmp_path)
    monkeypatch.setattr("riskframe.ml.tree_model.MAX_MODEL_ROWS", 10)
    monkeypatch.setattr("riskframe.operators.calibration.MAX_SHIPPED_KNOTS", 10)
    loaded_model = load_model(spark, tmp_path)
    assert isinstance(loaded_model, CalibratedAverage)
    assert_rows_equal(
        loaded_model.transform(unseen), as_tuples(original_model.transform(unseen))
    )
