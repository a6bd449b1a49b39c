"""Numeric array expressions that avoid higher-order functions to stay eligible for codegen."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column


def has_length(values: ColumnOrName, length: int) -> Column:
    """Return whether the array has exactly ``length`` elements; false for a null array."""
    return F.size(column(values)).eqNullSafe(length)


def finite_maximum(values: ColumnOrName) -> Column:
    """Return the maximum, or null if the array is empty or contains null, NaN or infinity."""
    numbers = column(values).cast("array<double>")
    max_value = F.array_max(numbers)
    is_finite = (max_value < math.inf) & (F.array_min(numbers) > -math.inf)
    # array_contains returns null instead of false if there is no match and the array has a null.
    has_no_nulls = F.array_contains(numbers, math.inf).isNotNull()
    return F.when(is_finite & has_no_nulls, max_value)


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum, or null if ``finite_maximum`` is null."""
    return (
        F.array_position(column(values).cast("array<double>"), finite_maximum(values))
        - 1
    )
