"""Skew-aware joins from an event log to a dimension table, handling hot keys and duplicates."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED
from fitloom.functions.names import column, quote_identifier

_SALT = "_salt"

# Upper bounds on the number of salted keys and on the salt buckets per key.
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 1_024

# Skew is estimated from a sample. The task count is capped because a single task merges all the
# sketches. The estimate affects only partitioning, never which rows appear in the result.
_SAMPLE_FRACTION = 0.02
_MAX_SKETCHES = 4_096

# Upper bounds on the keys broadcast to prefilter a table and the ranges pushed down to its scan.
_MAX_WANTED_KEYS, _MAX_KEY_RANGES = 1_000_000, 32


@dataclass(frozen=True)
class SaltingPlan:
    """The hot values of ``key`` to salt, and the number of salt buckets."""

    key: str
    hot_keys: tuple
    salts: int

    @property
    def join_columns(self) -> list[str]:
        return [self.key, _SALT] if self.hot_keys else [self.key]

    def spread(self, events: DataFrame, row_id: str) -> DataFrame:
        """Add a salt column, hashed from ``row_id`` so duplicates and retries get the same salt."""
        if not self.hot_keys:
            return events
        salt = F.pmod(F.xxhash64(column(row_id)), F.lit(self.salts)).cast("int")
        return events.withColumn(_SALT, F.when(self._is_hot(), salt).otherwise(0))

    def join(
        self, salted_events: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join to ``table``, replicating its hot-key rows once per salt."""
        if self.hot_keys:
            max_salt = F.when(self._is_hot(), self.salts - 1).otherwise(0)
            table = table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
        return salted_events.join(table, self.join_columns, how).drop(_SALT)

    def _is_hot(self) -> Column:
        return column(self.key).isin(*self.hot_keys)


class SkewStats(NamedTuple):
    """The salting plan for hot keys, and whether one row's duplicates would skew a partition."""

    salting: SaltingPlan
    has_hot_row: bool


def measure_skew(events: DataFrame, key: str, row_id: str) -> SkewStats:
    """Estimate the most frequent keys and the most frequent row ID in one scan of both columns."""
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_sampled, top_keys, top_row_ids = (
        events.select(column(key).alias("key"), column(row_id).alias("row_id"))
        .sample(_SAMPLE_FRACTION, DEFAULT_SEED)
        .coalesce(_MAX_SKETCHES)
        .selectExpr(
            "count(*)", f"approx_top_k(key, {_MAX_HOT_KEYS})", "approx_top_k(row_id, 1)"
        )
        .first()
    )
    threshold = max(1, n_sampled / num_partitions / 2)
    hot_keys = sorted(
        value for value, count in top_keys if count > threshold and value is not None
    )
    salting = SaltingPlan(key, tuple(hot_keys), min(4 * num_partitions, _MAX_SALTS))
    return SkewStats(salting, any(count > threshold for _, count in top_row_ids))


def deduplicate_and_join(
    events: DataFrame, table: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Deduplicate an at-least-once event log and join it to ``table``.

    Deduplication and the join share one shuffle and one sort of the events, with hot keys salted.
    An extra ``distinct`` runs first only if one row is heavily duplicated, which salting cannot
    fix. Both sides may be large; neither is broadcast unless Spark measures it to be small.
    """
    salting, has_hot_row = measure_skew(events, key, row_id)
    salted = salting.spread(events.distinct() if has_hot_row else events, row_id)
    window = Window.partitionBy(*map(column, salting.join_columns)).orderBy(
        column(row_id)
    )
    is_duplicate = F.lag(column(row_id)).over(window).eqNullSafe(column(row_id))
    deduped = (
        salted.withColumn("_is_copy", is_duplicate)
        .filter(~F.col("_is_copy"))
        .drop("_is_copy")
    )
    return salting.join(deduped, table)


def join_batch(
    batch: DataFrame, table: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Join a batch of new events to a large table, salting the batch's hot keys."""
    salting = measure_skew(batch, key, row_id).salting
    return salting.join(
        salting.spread(batch, row_id), prefilter_by_keys(table, batch, key), how
    )


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to a superset of the rows whose integer ``key`` appears in ``keys_df``.

    Key ranges are pushed down to the scan to skip row groups and pages, and a broadcast semi join
    filters the rest before any shuffle. With too many keys, only a min/max filter is applied.
    """
    keys = keys_df.select(column(key)).filter(column(key).isNotNull()).distinct()
    collected_keys = keys.limit(_MAX_WANTED_KEYS + 1).toArrow()
    if len(collected_keys) > _MAX_WANTED_KEYS:
        bounds = keys.agg(F.min(column(key)), F.max(column(key))).first()
        return table.filter(column(key).between(*bounds))
    sorted_keys = np.sort(collected_keys[key].to_numpy())
    widest_gaps = np.sort(np.argsort(np.diff(sorted_keys))[1 - _MAX_KEY_RANGES :])
    chunks = (chunk for chunk in np.split(sorted_keys, widest_gaps + 1) if len(chunk))
    predicate = " OR ".join(
        f"{quote_identifier(key)} BETWEEN {chunk[0]} AND {chunk[-1]}"
        for chunk in chunks
    )
    broadcast_keys = F.broadcast(table.sparkSession.createDataFrame(collected_keys))
    return table.filter(predicate or "false").join(broadcast_keys, key, "left_semi")
