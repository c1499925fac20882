"""Numeric parsing and validation of untrusted input. Missing values are always represented as null."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in cast would also accept hexadecimal strings and type suffixes, such as "1d".
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def is_finite(*names: str) -> Column:
    """Return true if all named columns are finite, and false if any is null, NaN or infinite."""
    predicate = " AND ".join(map(_is_finite_sql, names)) or "true"
    return F.expr(f"({predicate}) IS TRUE")


def finite(name: str) -> Column:
    """Return the named column's value if it is finite, otherwise null."""
    return F.expr(f"if({_is_finite_sql(name)}, `{name}`, NULL)")


def coerce_numeric(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, returning null for any other input."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def narrow_code(number: Column) -> Column:
    """Cast a category code to ``smallint``, returning null if it is fractional or out of range."""
    return F.when(number == F.rint(number), number.try_cast("smallint"))


def floor_fraction(count: Column, fraction: float) -> Column:
    """Compute ``floor(fraction * count)`` with integer arithmetic, so 0.29 of 100 gives 29, not 28."""
    ratio = Fraction(fraction).limit_denominator()
    return F.call_function(
        "div", count.cast("long") * ratio.numerator, F.lit(ratio.denominator)
    )


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Compute ``ceil(fraction * count)`` with integer arithmetic, so 0.07 of 100 gives 7, not 8."""
    return count - floor_fraction(count, 1 - fraction)


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp a non-null value to an inclusive range."""
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))


def log_scale_bin(value: Column | str, resolution: int) -> Column:
    """Return a value's bin index on an order-preserving logarithmic scale.

    A bin is about ``(1 + |value|) / resolution`` wide. All finite doubles fit into at most
    ``1,420 * resolution`` bins, so the data's range does not need to be known in advance.
    """
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return f"abs(double(`{name}`)) < double('Infinity')"
