"""Validation and preparation of training data.

Prepared data has its features in the double columns ``x0, x1, ...`` and its label in ``label``.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.names import column
from fitloom.functions.numeric import all_finite
from fitloom.sources.shared import checkpointed

_MIN_PARTITION_ROWS = 1 << 13
_MAX_PARTITION_ROWS = 1 << 21
_MIN_REPLICAS, _REPLICA_ROWS = 4, 1 << 13


class NoTrainingRows(ValueError):
    """Raised when a model is fitted on an empty training set."""

    def __init__(self) -> None:
        super().__init__("there are no rows to train on")


class TrainingRows(NamedTuple):
    """Evenly partitioned rows of features, label, ``held_out`` flag and optional ``replica``."""

    rows: DataFrame
    partitions: int
    n_train: int
    n_held_out: int


class DistinctRows(NamedTuple):
    """Rows deduplicated on ``inputs`` and label, with their occurrence counts in ``copies``."""

    rows: DataFrame
    inputs: list[str]
    n_distinct: int
    class_sizes: dict[int, int]


def prepare_training_rows(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int | None = None,
    held_out: Column | None = None,
    key: str | None = None,
) -> TrainingRows:
    """Validate training data and partition it evenly.

    If ``classes`` is given, labels must be in ``range(classes)``.

    If a unique ``key`` is given, its hash assigns rows to replicas and sorts them within each one.
    A randomised fit then gives the same model regardless of input layout or how many tasks process
    the replicas. Without a key, input that is already balanced is not shuffled.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    columns = [*_cast_training_columns(features, label), is_held_out.alias("held_out")]
    rows = df.select(*columns)
    partition_counts = rows.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"),
        F.count_if(~_is_valid_row(len(features), classes)).alias("unusable"),
        F.count_if("held_out").alias("held_out"),
    )
    n_rows, n_invalid, n_held_out, max_partition_size = partition_counts.agg(
        F.sum("n"), F.sum("unusable"), F.sum("held_out"), F.max("n")
    ).first()
    _raise_on_invalid_rows(n_invalid)
    if n_rows == n_held_out:
        raise NoTrainingRows()

    n_partitions = partitions_for(
        n_rows, df.sparkSession.sparkContext.defaultParallelism
    )
    if key is not None:
        n_replicas = max(
            _MIN_REPLICAS, math.ceil((n_rows - n_held_out) / _REPLICA_ROWS)
        )
        n_partitions = min(n_partitions, n_replicas)
        key_hash = F.xxhash64(column(key))
        replica = F.pmod(key_hash, F.lit(n_replicas)).cast("int")
        rows = (
            df.select(*columns, replica.alias("replica"), key_hash.alias("place"))
            .repartitionById(n_partitions, "replica")
            .sortWithinPartitions("replica", "place")
            .drop("place")
        )
    elif max_partition_size > 2 * n_rows / n_partitions:
        rows = rows.repartition(n_partitions)
    else:
        rows = rows.coalesce(n_partitions)
    return TrainingRows(rows, n_partitions, n_rows - n_held_out, n_held_out)


@contextmanager
def distinct_rows(
    df: DataFrame, features: Sequence[str], label: str, classes: int
) -> Iterator[DistinctRows]:
    """Validate, deduplicate and count a classifier's training rows in one scan.

    Low-precision measurements often repeat, so the result may be a tiny fraction of the input.
    """
    rows = df.select(*_cast_training_columns(features, label))
    with checkpointed(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    ) as distinct_df:
        code = F.when(_is_valid_row(len(features), classes), F.col("label").cast("int"))
        class_counts = (
            distinct_df.groupBy(code).agg(F.count("*"), F.sum("copies")).collect()
        )
        class_sizes = {code: size for code, _, size in class_counts}
        _raise_on_invalid_rows(class_sizes.get(None))
        if not class_sizes:
            raise NoTrainingRows()
        n_distinct = sum(n for _, n, _ in class_counts)
        yield DistinctRows(
            distinct_df, _input_names(len(features)), n_distinct, class_sizes
        )


def partitions_for(n_rows: int, cores: int) -> int:
    """Choose a partition count for ``n_rows`` rows.

    Uses one partition per core, fewer if they would be too small to be worth a task, or a multiple
    of the core count if they would be too large.
    """
    if n_rows <= cores * _MAX_PARTITION_ROWS:
        return min(cores, math.ceil(n_rows / _MIN_PARTITION_ROWS))
    return cores * math.ceil(n_rows / (cores * _MAX_PARTITION_ROWS))


def _input_names(width: int) -> list[str]:
    return [f"x{i}" for i in range(width)]


def _cast_training_columns(features: Sequence[str], label: str) -> list[Column]:
    renames = zip((*features, label), (*_input_names(len(features)), "label"))
    return [column(old).cast("double").alias(new) for old, new in renames]


def _is_valid_row(width: int, classes: int | None) -> Column:
    is_finite = all_finite([*_input_names(width), "label"])
    return (
        is_finite
        if classes is None
        else is_finite & F.col("label").isin(*range(classes))
    )


def _raise_on_invalid_rows(n_invalid: int | None) -> None:
    if n_invalid:
        raise ValueError(f"{n_invalid:,} training rows lack a feature or a valid label")
