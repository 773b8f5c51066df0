"""Exact medians without sorting the table or holding a column's values in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from riskframe.functions.columns import as_double

# Spark's exact median keeps every distinct value in one buffer, so limit its input to roughly this many.
MAX_EXACT_VALUES = 50_000
_GRID = 500
_SKETCH_ACCURACY = 4 * _GRID
_GRID_STEPS_KEPT = 5

Bracket = tuple[float, float]

_SKETCH = """struct(
    count({value}) AS values,
    count_if({value} <= {low}) AS below,
    count_if({value} > {low} AND {value} < {high}) AS inside,
    approx_percentile({value}, from_json('{shares}', 'array<double>'), {accuracy})
        FILTER (WHERE {value} > {low} AND {value} < {high}) AS grid
) AS {value}"""
_CLAMPED_MEDIAN = "median(greatest({low}, least({high}, {value}))) FILTER (WHERE {value} IS NOT NULL) AS {value}"


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's median (the mean of the middle two for an even count), or ``None`` if it has no values.

    Clamping values to a bracket around the median preserves the median while reducing cardinality.
    Each pass over ``df`` narrows all brackets by a factor of 100 using a mergeable sketch.
    """
    numeric_df = df.select(*(as_double(column).alias(column) for column in columns))
    brackets = dict.fromkeys(columns, (-math.inf, math.inf))
    pending = list(columns)
    while pending:
        sketches = numeric_df.selectExpr(
            *(_render_sql(_SKETCH, column, brackets[column]) for column in pending)
        ).first()
        brackets.update(
            {
                column: _narrow_bracket(brackets[column], sketches[column])
                for column in pending
            }
        )
        pending = [
            column
            for column in pending
            if sketches[column].inside * _GRID_STEPS_KEPT / _GRID > MAX_EXACT_VALUES
        ]
    return (
        numeric_df.selectExpr(
            *(_render_sql(_CLAMPED_MEDIAN, *item) for item in brackets.items())
        )
        .first()
        .asDict()
    )


def _render_sql(template: str, column: str, bracket: Bracket) -> str:
    low, high = (f"double('{bound!r}')" for bound in bracket)
    probabilities = [step / _GRID for step in range(_GRID + 1)]
    return template.format(
        value=f"`{column}`",
        low=low,
        high=high,
        shares=probabilities,
        accuracy=_SKETCH_ACCURACY,
    )


def _narrow_bracket(bracket: Bracket, sketch: Row) -> Bracket:
    """Return the grid quantiles that bracket the median, padded by one full step beyond the sketch's error."""
    if not sketch.inside:
        return bracket
    low_rank = (sketch.values - 1) // 2 - sketch.below
    high_rank = sketch.values // 2 - sketch.below
    low_index = low_rank * _GRID // sketch.inside - 1
    high_index = (high_rank + 1) * _GRID // sketch.inside + 2
    return (
        sketch.grid[min(low_index, _GRID)] if low_index >= 0 else bracket[0],
        sketch.grid[max(high_index, 0)] if high_index <= _GRID else bracket[1],
    )
