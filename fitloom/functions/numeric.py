"""Numeric expressions that treat null, NaN and infinity as missing and normalize them to null."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column, quote_identifier

_LONG_LIMIT = 2.0**63

# Sums of squares do not overflow for values up to HUGE. Larger values are first divided by
# HUGE_UNIT, a power of two, so rescaling them loses no precision.
HUGE, HUGE_UNIT = 2.0**450, 2.0**600


def all_finite(names: Iterable[str]) -> Column:
    """Return whether all named columns are non-null and finite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out NaN and both infinities.
    predicate = "{0} IS NOT NULL AND abs(double({0})) < double('inf')"
    return F.expr(
        " AND ".join(predicate.format(quote_identifier(name)) for name in names)
    )


def is_finite(name: str) -> Column:
    return all_finite([name])


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    number = column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def safe_multiply(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left * right``, or null on a missing operand or overflow."""
    return finite(column(left).cast("double") * column(right))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``dividend / divisor``, or null on a missing operand, zero divisor or overflow."""
    return finite(F.try_divide(column(dividend), finite(divisor)))


def truncate_to_long(value: ColumnOrName) -> Column:
    """Truncate the value toward zero; null if it is missing or does not fit in 64 bits."""
    number = column(value)
    return F.when(
        (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT), number.cast("bigint")
    )


def linear_combination(
    values: Sequence[ColumnOrName], weights: Sequence[float], intercept: float
) -> Column:
    """Return ``intercept + sum(weight * value)``, summed from left to right."""
    terms = (
        column(value) * float(weight)
        for value, weight in zip(values, weights, strict=True)
    )
    return reduce(add, terms, F.lit(float(intercept)))


def varies(value: ColumnOrName) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values.

    Variance is unreliable for this: rounding error from merging partial means gives a constant
    column a tiny positive variance.
    """
    return F.min(column(value)) < F.max(column(value))


def mean(value: ColumnOrName) -> Column:
    """Return an ``avg`` aggregate that does not overflow on finite inputs."""
    return _aggregate_without_overflow(F.avg, column(value))


def population_deviation(value: ColumnOrName) -> Column:
    """Return a ``stddev_pop`` aggregate that does not overflow on finite inputs."""
    return _aggregate_without_overflow(F.stddev_pop, column(value))


def _aggregate_without_overflow(
    agg_func: Callable[[Column], Column], value: Column
) -> Column:
    rescaled = agg_func(value * (1 / HUGE_UNIT)) * HUGE_UNIT
    return F.when(F.max(F.abs(value)) > HUGE, rescaled).otherwise(agg_func(value))
