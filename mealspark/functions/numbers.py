"""Rounding, exact aggregation and formatting for measures with one decimal place."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_tenth(col_name: str) -> Column:
    """Round a column to one decimal by its exact binary value, ties to even, as Python's ``round(x, 1)`` does.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead and round 0.15, which is
    really 0.1499..., to 0.2. Multiplying by ten can also produce a false tie at .5, so the rounding error of
    that product, which ``2x - (10x - 8x)`` gives exactly, is used as the tiebreaker. The value is referenced
    several times, which is why this takes a column name rather than an expression.
    """
    x = f"`{col_name}`"
    is_midpoint = f"abs(10 * {x} - rint(10 * {x})) = 0.5D"
    rounding_error = f"2 * {x} - (10 * {x} - 8 * {x})"
    return F.expr(
        f"rint(10 * {x} + if({is_midpoint}, signum({rounding_error}) / 2, 0)) / 10"
    )


def round_columns_to_tenth(columns: Iterable[str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies :func:`round_tenth` to each column."""
    return {column: round_tenth(column) for column in columns}


def to_tenths(value: Column) -> Column:
    """Convert a value to the nearest whole number of tenths, or null for NaN.

    This removes float32 rounding noise, and sums of whole numbers are exact and order-independent up to 2^53.
    """
    return F.nanvl(F.rint(value * 10), F.lit(None))


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_total(value: Column) -> Column:
    """Sum like :func:`total`, but round each value to the nearest tenth first so that the sum is exact."""
    return total(to_tenths(value)) / 10


def exact_mean(value: Column) -> Column:
    """Average the values in a group after rounding each to the nearest tenth, returning null if there are none."""
    return F.try_divide(F.sum(to_tenths(value)), F.count(to_tenths(value)) * 10)


def format_metric(value: Column, grouped: bool = False) -> Column:
    """Format a value for display, rounded like :func:`round_tenth`, with thousands separators if ``grouped``."""
    formatted = F.format_number(value, 1)
    return formatted if grouped else F.translate(formatted, ",", "")


def greatest_common_divisor(values: Column) -> Column:
    """Compute the greatest common divisor of a non-empty array of positive integers.

    The GCD divides the minimum value, so it is enough to test that value's divisor pairs up to its square root.
    """
    min_value = F.array_min(values)
    small_divisors = F.filter(
        F.sequence(F.lit(1), F.sqrt(min_value).cast("long")),
        lambda d: min_value % d == 0,
    )
    divisors = F.flatten(
        F.transform(small_divisors, lambda d: F.array(d, (min_value / d).cast("long")))
    )
    common_divisors = F.filter(
        divisors, lambda d: F.forall(values, lambda value: value % d == 0)
    )
    return F.when(min_value == 1, min_value).otherwise(F.array_max(common_divisors))
