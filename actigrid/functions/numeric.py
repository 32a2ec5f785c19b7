"""Numeric helpers that have no single built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, isnan, lit, pmod, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def truncating_div(value: ColumnOrName, divisor: int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", as_column(value), lit(divisor))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Return the exact integer quotient, rounded toward negative infinity."""
    value = as_column(value)
    return truncating_div(value - pmod(value, lit(divisor)), divisor)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves null and NaN."""
    return (
        when(isnan(value), value)
        .when(value < low, low)
        .when(value > high, high)
        .otherwise(value)
    )


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is finite: false for null, NaN and positive or negative infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))
