"""Numeric parsing, validation and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName, to_column

DECIMAL_LITERAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, which would distort rankings."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = to_column(value)
    return F.when(F.abs(value) < math.inf, value)


def concentration_or_null(value: ColumnOrName) -> Column:
    """Return a finite, non-negative concentration, or null. Negative values are sensor faults."""
    value = to_column(value)
    return F.when((value >= 0) & (value < math.inf), value)


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal literal as a double, returning null for any other input.

    A cast alone would also accept `15f`, `0x1p3` and `NaN`.
    """
    text = to_column(text).cast("string")
    return F.when(
        text.rlike(DECIMAL_LITERAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def to_exact_long(value: ColumnOrName) -> Column:
    """Cast a double to bigint, returning null if it cannot be converted exactly."""
    value = to_column(value)
    return F.when(value == F.rint(value), value.try_cast("bigint"))


def round_scaled(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round to `decimals` places using half-to-even rounding on the scaled double, as NumPy does.

    `round` and `bround` use the decimal string representation and differ on values such as 1.015.
    Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10.0**decimals
    return F.rint(to_column(value) * scale) / scale + 0.0
