"""Small helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_double(column: str) -> Column:
    """Cast the column to double, mapping booleans to 0 or 1 and NaN to null."""
    return F.expr(f"nanvl(CAST(`{column}` AS DOUBLE), NULL)")


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide using integer arithmetic to avoid floating-point precision loss."""
    return F.call_function("div", dividend, F.lit(divisor))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream use.

    Spark inlines a projected expression into every filter that references it, but does not inline generator output.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
