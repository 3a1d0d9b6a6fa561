"""Numeric helpers: finiteness checks, error metrics and rounding for deterministic rankings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Return a predicate that excludes null, NaN and infinite values.

    Spark orders NaN above infinity, and range predicates can be pushed down to the scan.
    """
    return (value > -math.inf) & (value < math.inf)


def round_to_thousandths(value: Column) -> Column:
    """Return `value` as a whole number of thousandths, rounding the double's exact value half to even.

    Multiplying by 1000 can create a false tie (2.0035 is stored as 2.00349999...). Splitting the
    double into a float and a remainder makes both products exact, which recovers the rounding
    error. Its sign determines which way to break the tie.
    """
    scaled = value * 1000
    high_part = value.cast("float").cast("double")
    rounding_error = (high_part * 1000 - scaled) + (value - high_part) * 1000
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return F.rint(
        F.when(is_tie, scaled + F.signum(rounding_error) / 4).otherwise(scaled)
    )


def score_sort_key(score: Column) -> Column:
    """Return a sort key that treats scores equal to nine decimals as ties, regardless of summation order."""
    return F.rint(score * 10**SCORE_DECIMALS)


def root_mean_square(sum_of_squares: Column, count: Column) -> Column:
    """Return the root mean square, or null if `count` is zero."""
    return F.sqrt(F.try_divide(sum_of_squares, count))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over rows matching the optional `condition`, returning 0 instead of null for an empty sum."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def deterministic_sum(value: Column) -> Column:
    """Compute an order-independent sum using fixed-point arithmetic with 24 decimal places.

    Falls back to a regular sum if any value or the total reaches 1e14 in magnitude.
    """
    as_decimal = value.try_cast("decimal(38, 24)")
    return F.coalesce(
        F.when(F.max(F.abs(value)) < 1e14, F.try_sum(as_decimal).cast("double")),
        F.sum(value),
    )
