"""A forest represented as a flat list of leaves, each with the split conditions on its decision path."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from riskframe.config import CATEGORICAL_INPUTS, NUMERIC_INPUTS

Knots = Sequence[tuple[float, float]]
UNCALIBRATED: Knots = ((0.0, 0.0), (1.0, 1.0))


class Sigmoid(NamedTuple):
    """Platt scaling parameters: the calibrated log odds are linear in the raw score."""

    slope: float
    intercept: float


class Condition(NamedTuple):
    """A numeric (``<=``, ``>``) or categorical (``=``, ``!=``) split; ``if_null`` is its result for missing values."""

    feature: str | None
    op: str | None
    threshold: float | None = None
    category: str | None = None
    if_null: bool | None = False

    @property
    def operand(self) -> float | str | None:
        """The threshold or category to compare against, or ``None`` if the condition is malformed."""
        if self.feature in CATEGORICAL_INPUTS and self.op in ("=", "!="):
            return self.category
        if (
            self.feature in NUMERIC_INPUTS
            and self.op in ("<=", ">")
            and not math.isnan(self.threshold or 0)
        ):
            return self.threshold
        return None


class Leaf(NamedTuple):
    member_no: int
    tree_no: int
    tests: tuple[Condition, ...]
    leaf_value: float
