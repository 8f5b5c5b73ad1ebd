"""Rounding, sum and ratio helpers that do not raise on nulls or division by zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(20,2)"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def round_half_even(value: Column) -> Column:
    """Round a double to two decimal places as NumPy does: scale, round half to even, scale back."""
    return F.rint(value * 100) / 100


def round_to_int(value: Column | str) -> Column:
    """Round a double with two decimal places to an int, half away from zero. Returns null on overflow."""
    return (as_column(value) + F.signum(value) * 0.5).try_cast("int")


def to_decimal(value: Column | str, precision: int) -> Column:
    """Convert a double to the nearest ``decimal(precision,2)``, or null on overflow.

    Scales to integer hundredths because a direct cast converts every value to a string and parses it. Checks
    the range first because ``try_cast`` throws and catches an exception for every value that overflows.
    """
    hundredths = F.rint(as_column(value) * 100)
    valid_hundredths = F.when(F.abs(hundredths) < 10.0**precision, hundredths).cast(
        "bigint"
    )
    return (valid_hundredths.cast(f"decimal({precision},0)") * F.expr("0.01")).cast(
        f"decimal({precision},2)"
    )


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if all are null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def stable_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two amounts so that equal fractions, such as 0.3/0.1 and 3/1, produce the same double.

    Amounts scaled to integer hundredths are exact in floating point, so only the division rounds.
    """
    return safe_divide(as_column(numerator) * 100, as_column(denominator) * 100)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as decimals and round to two places, half away from zero. Returns null on division by zero."""
    quotient = F.try_divide(
        as_column(numerator).cast(TOTAL_TYPE), as_column(denominator).cast(TOTAL_TYPE)
    )
    return quotient.cast(TOTAL_TYPE)


def bucketize(
    value: Column | str, upper_bounds: Sequence[float], labels: Sequence[object]
) -> Column:
    """Map ``value`` to a bucket label using ascending, exclusive upper bounds.

    ``labels`` must end with one extra entry for values at or above the last bound. Nulls are preserved.
    """
    value = as_column(value)
    case_expr = F.when(value.isNull(), None)
    for upper_bound, label in zip(upper_bounds, labels[:-1], strict=True):
        case_expr = case_expr.when(value < upper_bound, label)
    return case_expr.otherwise(labels[-1])
