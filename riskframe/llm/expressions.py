"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(array_col: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def prefix_sums(array_col: Column) -> Column:
    """Compute prefix sums of an integer array with a Hillis-Steele scan; repeated appends would take quadratic time."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)).cast("int"))
        return F.aggregate(steps, values, scan_step)

    return let(array_col, scan)
