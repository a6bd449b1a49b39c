"""Exact binomial tail probabilities as Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_tail(k: Column, n: Column, rate: float) -> Column:
    """Return the probability of at most ``k`` events in ``n`` trials; 1 if ``k`` exceeds the mean.

    This is the Clopper-Pearson p-value for the null hypothesis that the true rate is at least
    ``rate``. Terms are summed from k downwards. Terms more than 20 standard deviations below k are
    less than 1e-80 and do not affect a double-precision result.
    """
    log_pmf = (
        _log_factorial(n)
        - _log_factorial(k)
        - _log_factorial(n - k)
        + k * math.log(rate)
        + (n - k) * math.log1p(-rate)
    )
    min_events = F.greatest(k - F.ceil(10 * F.sqrt(n)), F.lit(0))

    def add_term(acc: Column, events: Column) -> Column:
        next_term = acc.term * events / (n - events + 1) * ((1 - rate) / rate)
        return F.struct((acc.total + acc.term).alias("total"), next_term.alias("term"))

    initial = F.struct(F.lit(0.0).alias("total"), F.exp(log_pmf).alias("term"))
    tail = F.aggregate(F.sequence(k, min_events, F.lit(-1)), initial, add_term).total
    return F.when(k <= n * rate, F.least(tail, F.lit(1.0))).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) exactly up to n = 20, then by Stirling's series (accurate to 1e-12)."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)
