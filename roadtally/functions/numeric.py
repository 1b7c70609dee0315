"""Numeric expressions with explicit edge-case handling: NaN, integer means and rounding ties."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, try_divide, when


def is_number(column: str) -> Column:
    """Check whether a value is neither null nor NaN."""
    return expr(f"{column} IS NOT NULL AND NOT isnan({column})")


def is_finite(column: str) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return all_finite([column])


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are finite."""
    return expr(
        " AND ".join(f"abs(double({name})) < double('inf')" for name in columns)
    )


def finite(column: str) -> Column:
    """Replace non-finite values with null, so that aggregates skip them."""
    return when(is_finite(column), col(column))


def positive_or_null(column: str) -> Column:
    """Return the value if finite and positive, else null. Some gauges report 0 for 'unknown'."""
    return expr(
        f"CASE WHEN {column} > 0 AND {column} < double('inf') THEN {column} END"
    )


def value_range(column: Column | str) -> Column:
    """Return a group's maximum value minus its minimum."""
    return F.max(column) - F.min(column)


def integer_mean(column: str) -> Column:
    """Return a group's integer mean, truncated toward zero, or null if it has no values."""
    return expr(f"sum({column}) div nullif(count({column}), 0)")


def round_quotient(dividend: Column, divisor: Column, digits: int) -> Column:
    """Round `dividend / divisor` to `digits` decimals, half to even; null if the divisor is 0.

    Scaling before dividing preserves exact ties such as 1/80 = 0.0125.
    """
    scale = 10.0**digits
    return rint(try_divide(dividend * scale, divisor)) / scale


def round_scaled(value: Column) -> Column:
    """Round to two decimals like `numpy.round`: scale by 100, round half to even, scale back."""
    return rint(value * 100.0) / 100.0


def round_exact(column: str) -> Column:
    """Round to two decimals like Python's `round`, using the double's exact binary value.

    2.675 is stored as 2.67499..., so it rounds down, although 2.675 * 100 evaluates to 267.5.
    Expanding 100 to 128 - 32 + 4 gives an exact comparison with the nearest midpoint: scaling by a
    power of two is exact, and so is subtracting numbers within a factor of two of each other
    (Sterbenz's lemma).
    """
    midpoint = f"(rint({column} * 100D - 0.5D) + 0.5D)"
    direction = f"signum({column} * 128D - {midpoint} - {column} * 32D + {column} * 4D)"
    return expr(f"rint({midpoint} + {direction} * 0.25D) / 100D")


def floor_to_multiple(column: str, width: int) -> Column:
    """Round the value down to the nearest multiple of `width`."""
    return expr(f"floor({column}) - pmod(floor({column}), {width})")
