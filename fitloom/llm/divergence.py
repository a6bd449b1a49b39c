"""Measure vocabulary divergence between sources in a language and find their distinctive terms.

Counts are converted to smoothed rates in integer parts per billion, so distances are exact and
independent of summation order. There is one task per unordered source pair and vocabulary shard.
It intersects the two sorted arrays of term ids and counts with galloping search, then scores the
terms used by both, one or neither of the sources. Source vectors always stay sparse.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.term_profiles import TermProfiles

# A rate is 1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * number of terms)).
SCALE, SMOOTHING = 1000**3, 5

_RUN = 8
_TASK_KEYS = ("lang", "first", "second", "shard")
_SUM_COLUMNS = ("distance", "divergence", "n_shared", "n_own")
_PAIR_SCORES_SCHEMA = (
    "lang string, source string, other string, distance long, divergence double, "
    "n_shared long, n_own long"
)


def compute_pair_divergences(profiles: TermProfiles) -> DataFrame:
    """Return one row per ``lang``, ``source`` and ``other`` source in that language.

    - ``distance``: the L1 distance between their rates over all retained terms;
    - ``divergence``: the Kullback-Leibler divergence of the source from the other, in bits;
    - ``n_shared`` and ``n_own``: how many of the source's terms the other uses and does not use;
    - ``rank``: starts at 1 for the most distant other source, with ties broken by name.

    All metrics are 0 for a language with no retained terms, and a language with a single source
    produces no rows. Both the cost and the output size are quadratic in the number of sources.
    """
    arrays = _build_sparse_arrays(profiles)
    source_number = F.col("number")
    later = F.explode(F.sequence(source_number + 1, "n_sources")).alias("second")
    earlier = F.explode(F.sequence(F.lit(1), source_number - 1)).alias("first")
    left = arrays.filter("number < n_sources").select(
        "*", source_number.alias("first"), later
    )
    right = arrays.filter("number > 1").select(
        "*", earlier, source_number.alias("second")
    )
    # toDF gives one side distinct column references, as needed to cogroup a DataFrame with itself.
    cogrouped = left.groupBy(*_TASK_KEYS).cogroup(
        right.toDF(*right.columns).groupBy(*_TASK_KEYS)
    )
    return (
        cogrouped.applyInArrow(_score_pair, _PAIR_SCORES_SCHEMA)
        .groupBy("lang", "source", "other")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumn("rank", _rank("distance", "other"))
    )


def find_distinctive_terms(profiles: TermProfiles, top: int = 50) -> DataFrame:
    """Return the ``top`` terms per ``lang`` and ``source`` by ``excess`` over the language's rate.

    A ``term`` qualifies if its ``rate`` in the source exceeds its language-wide rate. ``rank``
    starts at 1, with ties broken by the byte order of the terms.
    """
    rate = _smoothed_rate("count", "total")
    excess = rate - _smoothed_rate("lang_count", "lang_total")
    return (
        profiles.counts.join(profiles.groups, ["lang", "source"])
        .select(
            "lang",
            "source",
            "term",
            "count",
            rate.alias("rate"),
            excess.alias("excess"),
        )
        .filter("excess > 0")
        .withColumn("rank", _rank("excess", "term"))
        .filter(F.col("rank") <= top)
    )


def rates(counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
    """Compute smoothed rates by base-1000 long division, which fits in 64 bits up to 9e15 words."""
    quotient, remainder = 0, counts + SMOOTHING
    for _ in range(3):
        digits, remainder = np.divmod(
            remainder * 1000, max(total + SMOOTHING * n_terms, 1)
        )
        quotient = quotient * 1000 + digits
    return quotient + 1


def intersect(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in two strictly increasing arrays.

    The search for each value of the shorter array resumes at the previous value's position, first
    doubling and then halving the step (Bentley and Yao, 1976). The shorter array is split into
    short runs, and the search is vectorized across them.
    """
    if len(left) > len(right):
        return intersect(right, left)[::-1]
    positions = np.empty(len(left), np.int64)
    cursors = np.zeros(len(left), np.int64)
    for i in range(min(_RUN, len(left))):
        targets = left[i::_RUN]
        positions[i::_RUN] = cursors = _galloping_search(
            right, targets, cursors[: len(targets)]
        )
    left_indices = np.flatnonzero(right.take(positions, mode="clip") == left)
    return left_indices, positions[left_indices]


def _galloping_search(
    values: np.ndarray, targets: np.ndarray, cursors: np.ndarray
) -> np.ndarray:
    """Advance each cursor past all values smaller than its target."""

    def can_skip(step: int) -> np.ndarray:
        last = cursors + step - 1
        return (last < len(values)) & (values.take(last, mode="clip") < targets)

    step = 1
    while (skip_mask := can_skip(step)).any():
        cursors, step = cursors + step * skip_mask, 2 * step
    while step := step // 2:
        cursors = cursors + step * can_skip(step)
    return cursors


class _Side(NamedTuple):
    """Sparse term rates for one source in one shard, with a default rate for unused terms."""

    source: str
    term_ids: np.ndarray
    rates: np.ndarray
    unused_rate: int

    @classmethod
    def of(cls, row: pa.Table) -> "_Side":
        term_ids, counts = (
            field.to_numpy() for field in row["entries"][0].values.flatten()
        )
        smoothed = rates(
            np.append(counts, 0), row["total"][0].as_py(), row["n_terms"][0].as_py()
        )
        return cls(row["source"][0].as_py(), term_ids, smoothed[:-1], smoothed[-1])


def _score_pair(first: pa.Table, second: pa.Table) -> pa.Table:
    a, b = _Side.of(first), _Side.of(second)
    indices_a, indices_b = intersect(a.term_ids, b.term_ids)
    only_a = np.delete(a.rates, indices_a)
    only_b = np.delete(b.rates, indices_b)
    n_absent = (
        first["shard_terms"][0].as_py() - len(indices_a) - len(only_a) - len(only_b)
    )
    distance, kl_ab, kl_ba = 0, 0.0, 0.0
    for p, q, weight in (
        (a.rates[indices_a], b.rates[indices_b], 1),
        (only_a, b.unused_rate, 1),
        (a.unused_rate, only_b, 1),
        (a.unused_rate, b.unused_rate, n_absent),
    ):
        scaled_log_ratio = np.log2(p / q) * weight / SCALE
        distance += weight * int(np.abs(p - q).sum())
        kl_ab = kl_ab + (p * scaled_log_ratio).sum()
        kl_ba = kl_ba - (q * scaled_log_ratio).sum()
    return pa.table(
        {
            "lang": first["lang"].take([0, 0]),
            "source": [a.source, b.source],
            "other": [b.source, a.source],
            "distance": [distance] * 2,
            "divergence": [kl_ab, kl_ba],
            "n_shared": [len(indices_a)] * 2,
            "n_own": [len(only_a), len(only_b)],
        }
    )


def _build_sparse_arrays(profiles: TermProfiles) -> DataFrame:
    """Collect sorted ``entries`` for each group and shard of its language, including empty ones."""
    group_keys = ["lang", "source", "shard"]
    entries = F.sort_array(F.collect_list(F.struct("term_id", "count"))).alias(
        "entries"
    )
    return (
        profiles.groups.join(profiles.shards, "lang", "left")
        .fillna(0)
        .join(
            profiles.counts.groupBy(*group_keys).agg(entries).hint("merge"),
            group_keys,
            "left",
        )
        .withColumn("entries", F.coalesce("entries", F.array()))
    )


def _smoothed_rate(count: str, total: str) -> Column:
    scaled = f"CAST({count} + {SMOOTHING} AS DECIMAL(20)) * {SCALE}"
    return F.expr(f"1 + {scaled} div ({total} + {SMOOTHING} * n_terms)")


def _rank(metric: str, tiebreaker: str) -> Column:
    return F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc(metric), tiebreaker)
    )
