"""Expressions that derive risk scores, labels and explanations from success probabilities and feature contributions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.config import DEFAULT_THRESHOLD
from riskframe.functions.columns import as_column

SUCCESS, FAILURE = "Success", "Failure"


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even using double arithmetic, normalizing negative zero to zero."""
    return F.rint(as_column(value) * 10**decimals) / 10**decimals + 0.0


def failure_probability(success_probability: Column | str) -> Column:
    return 1 - as_column(success_probability)


def risk_score(success_probability: Column | str) -> Column:
    """Return the failure probability on a scale of 0 to 100, rounded to one decimal place."""
    return round_half_even(failure_probability(success_probability) * 100, 1)


def risk_band(score: Column | str) -> Column:
    """Map a rounded risk score to its risk band, preserving nulls."""
    score = as_column(score)
    return (
        F.when(score < 10, "Low")
        .when(score < 25, "Moderate")
        .when(score < 50, "High")
        .when(score >= 50, "Critical")
    )


def is_flagged(
    success_probability: Column | str, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Return whether the unrounded failure probability is at or above the operating threshold."""
    return failure_probability(success_probability) >= threshold


def outcome_name(is_failure: Column) -> Column:
    return F.when(is_failure, FAILURE).when(~is_failure, SUCCESS)


def predicted_label(
    success_probability: Column | str, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Return the predicted outcome at the operating threshold."""
    return outcome_name(is_flagged(success_probability, threshold))


def likelier_label(success_probability: Column | str) -> Column:
    """Return the more probable outcome. A probability of exactly 0.5 counts as a success."""
    return outcome_name(as_column(success_probability) < 0.5)


def direction(contribution: Column | str) -> Column:
    return F.when(as_column(contribution) > 0, "increases").otherwise("decreases")


def format_reason(
    label: Column | str, value: Column | str, effect: Column | str
) -> Column:
    return F.concat(
        label,
        F.lit(" = "),
        value,
        F.lit(" ("),
        effect,
        F.lit(" predicted success probability)"),
    )
