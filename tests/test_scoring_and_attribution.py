import functools
import itertools
import math
import operator
import random
import statistics

import numpy as np
import pytest
from pyspark.ml import Transformer
from pyspark.sql import functions as F

from riskframe.config import (
    CATEGORICAL_INPUTS,
    INPUT_DEFAULTS,
    INPUT_TYPES,
    MODEL_INPUTS,
    PROBABILITY_COL,
)
from riskframe.ml.leaves import UNCALIBRATED, Condition, Leaf
from riskframe.ml.tree_model import TreeModel
from riskframe.operators import attribution, scoring
from riskframe.sources import schemas
from tests.support import as_tuples, assert_rows_equal, make_df

INPUT_SCHEMA = schemas.columns(launch_id="bigint", **INPUT_TYPES)


def evaluate_condition(condition: Condition, row: dict) -> bool:
    if condition.feature not in MODEL_INPUTS:
        return False
    value = row.get(condition.feature)
    if value is None or value != value:
        return bool(condition.if_null)
    if condition.feature in CATEGORICAL_INPUTS:
        operand = condition.category
        comparisons = {"=": operator.eq, "!=": operator.ne}
    else:
        operand = condition.threshold
        comparisons = {"<=": operator.le, ">": operator.gt}
    return (
        operand is not None
        and condition.op in comparisons
        and comparisons[condition.op](value, operand)
    )


def compute_reference_score(model: TreeModel, row: dict) -> float | None:
    calibrated_scores = []
    for member, knots in model.knots.items():
        leaves = (leaf for leaf in model.leaves if leaf.member_no == member)
        if values := [
            leaf.leaf_value
            for leaf in leaves
            if all(evaluate_condition(cond, row) for cond in leaf.tests)
        ]:
            calibrated_scores.append(np.interp(statistics.fmean(values), *zip(*knots)))
    return statistics.fmean(calibrated_scores) if calibrated_scores else None


def generate_edge_case_rows(count: int) -> list[dict]:
    rng = random.Random(count)
    return [
        {
            "launch_id": launch_id,
            "country_grouped": rng.choice(["a", "A", "", "new", None]),
            "temp_max_c": rng.choice([-math.inf, 0.0, 0.5, 1.0, 7.0, math.nan, None]),
            "decade": rng.choice([0, 1, 2, None]),
            "weather_available": rng.choice([True, False, None]),
        }
        for launch_id in range(count)
    ]


def build_edge_case_model() -> TreeModel:
    """Build a model that exercises scoring edge cases.

    It has overlapping and non-exhaustive leaves, more leaves than fit in one bitmask word,
    malformed conditions, and ensemble members without calibration knots or leaves.
    """
    rng = random.Random(2)

    def generate_condition() -> Condition:
        return Condition(
            rng.choice(
                [
                    *["country_grouped", "temp_max_c", "decade", "weather_available"]
                    * 4,
                    "nonsense",
                    None,
                ]
            ),
            rng.choice(["<=", ">", "<=", ">", "=", "!=", "<", None]),
            rng.choice([0.0, 0.5, 1.0, 1.0, math.nan, None]),
            rng.choice(["a", "", None]),
            rng.choice([True, False, None]),
        )

    leaves = [
        Leaf(
            member,
            rng.randrange(2),
            tuple(generate_condition() for _ in range(rng.randint(1, 2))),
            rng.random(),
        )
        for member, leaf_count in {0: 220, 3: 4, 5: 6, 6: 5}.items()
        for _ in range(leaf_count)
    ]
    knots = {
        0: [(0.6, 0.9), (0.4, 0.1), (0.5, 0.1)],
        3: UNCALIBRATED,
        5: [(0.5, 0.3)],
        9: UNCALIBRATED,
    }
    return TreeModel(leaves, knots)


@pytest.mark.parametrize(
    "model",
    [
        build_edge_case_model(),
        TreeModel(
            [Leaf(0, 0, (Condition("decade", ">", 1.0),), 0.25)], {0: UNCALIBRATED}
        ),
        TreeModel([Leaf(0, 0, (), 0.25)], {0: UNCALIBRATED}),
        TreeModel([], {}),
    ],
    ids=["odd", "partial", "constant", "empty"],
)
def test_saved_model_scores_match_reference(spark, tmp_path, model):
    rows = generate_edge_case_rows(300)
    model.save(spark, tmp_path)
    scores = (
        TreeModel.load(spark, tmp_path)
        .transform(make_df(spark, rows, INPUT_SCHEMA))
        .select("launch_id", PROBABILITY_COL)
    )
    assert_rows_equal(
        scores,
        [(row["launch_id"], compute_reference_score(model, row)) for row in rows],
        1e-12,
    )


def test_missing_model_or_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no model"):
        TreeModel.load(spark, tmp_path)
    with pytest.raises(ValueError, match="precipitation_mm"):
        build_edge_case_model().transform(
            make_df(spark, [], INPUT_SCHEMA).drop("precipitation_mm")
        )


def test_scenario_defaults(spark):
    df = make_df(
        spark,
        [(" x", -5, math.nan)],
        "country_grouped string, site_prior_flights int, temp_max_c double",
    )
    expected = INPUT_DEFAULTS | {"country_grouped": " x", "site_prior_flights": -5}
    assert scoring.fill_default_inputs(df).first().asDict() == expected
    assert (
        scoring.fill_default_inputs(df, country_like_site=True)
        .first()
        .country_prior_flights
        == -5
    )


class FormulaModel(Transformer):
    """Wrap a row-wise scoring function as a black-box model that the explainer calls only through ``transform``."""

    def __init__(self, score_fn):
        super().__init__()
        self.score = score_fn

    def _transform(self, dataset):
        return self.score(dataset)


def test_product_of_two_inputs_has_equal_shap_values(spark):
    product_model = FormulaModel(
        lambda df: df.withColumn(PROBABILITY_COL, F.col("temp_max_c") * F.col("decade"))
    )
    input_df, background_df = (
        make_df(
            spark, [{"launch_id": 1, "temp_max_c": 1.0 * n, "decade": n}], INPUT_SCHEMA
        )
        for n in (1, 0)
    )
    shap_df = attribution.explode_contributions(
        attribution.Explainer(product_model, background_df).explain(input_df)
    )
    expected = dict.fromkeys(MODEL_INPUTS, 0.0) | {"temp_max_c": 0.5, "decade": 0.5}
    assert_rows_equal(shap_df.select("feature", "shap_value"), expected.items())


def compute_exact_shapley(
    model: TreeModel, row: dict, background: list[dict]
) -> np.ndarray:
    """Compute exact Shapley values by evaluating every subset of the inputs that the model uses."""
    num_inputs = len(model.inputs)
    subsets = np.arange(2**num_inputs)

    def compute_leaf_masks(record: dict) -> list[np.ndarray]:
        return [
            np.array(
                [
                    all(
                        evaluate_condition(cond, record)
                        for cond in leaf.tests
                        if cond.feature == name
                    )
                    for leaf in model.leaves
                ]
            )
            for name in model.inputs
        ]

    row_masks = compute_leaf_masks(row)
    subset_scores = np.zeros(len(subsets))
    membership = np.array(
        [[leaf.member_no == member for member in model.knots] for leaf in model.leaves],
        dtype=float,
    )
    leaf_values = membership * np.array([[leaf.leaf_value] for leaf in model.leaves])
    for background_masks in map(compute_leaf_masks, background):
        active_leaves = np.ones((1, len(model.leaves)), dtype=bool)
        for row_mask, background_mask in zip(row_masks, background_masks):
            active_leaves = np.concatenate(
                [active_leaves & background_mask, active_leaves & row_mask]
            )
        raw_scores = (active_leaves @ leaf_values) / (active_leaves @ membership)
        subset_scores += np.mean(
            [
                np.interp(score, *zip(*knots))
                for score, knots in zip(raw_scores.T, model.knots.values())
            ],
            axis=0,
        )

    weights = np.array(
        [
            1 / (num_inputs * math.comb(num_inputs - 1, size))
            for size in range(num_inputs)
        ]
    )
    shap_values = np.zeros(len(MODEL_INPUTS))
    for bit, name in enumerate(model.inputs):
        subsets_without_input = subsets[subsets >> bit & 1 == 0]
        marginal_gains = (
            subset_scores[subsets_without_input | 1 << bit]
            - subset_scores[subsets_without_input]
        )
        shap_values[MODEL_INPUTS.index(name)] = (
            weights[np.bitwise_count(subsets_without_input)] @ marginal_gains
        )
    return shap_values / len(background)


@pytest.mark.parametrize("opaque", [False, True])
def test_contributions_approximate_exact_shapley_on_edge_cases(spark, opaque):
    base_model = build_edge_case_model()
    leaves = [
        leaf
        for leaf in base_model.leaves
        if all(cond.feature in MODEL_INPUTS for cond in leaf.tests)
    ]
    model = TreeModel([*leaves, Leaf(0, 0, (), 0.5)], {0: base_model.knots[0]})
    rows = generate_edge_case_rows(12)
    background = generate_edge_case_rows(5)
    scorer = FormulaModel(model.transform) if opaque else model
    explainer = attribution.Explainer(
        scorer, make_df(spark, background, INPUT_SCHEMA), 1000
    )
    for launch_id, values in as_tuples(
        explainer.explain(make_df(spark, rows, INPUT_SCHEMA)).select(
            "launch_id", "contributions"
        )
    ):
        assert values == pytest.approx(
            compute_exact_shapley(model, rows[launch_id], background), abs=0.02
        )
        assert sum(values) == pytest.approx(
            compute_reference_score(model, rows[launch_id]) - explainer.base_value,
            abs=1e-9,
        )
