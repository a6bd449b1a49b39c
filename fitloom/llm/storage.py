"""Materialize intermediate results as Parquet in shared storage, so they survive executor loss."""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fitloom.session import default_settings
from fitloom.sources.shared import resolve_hadoop_path, scratch_folder, get_shared_root

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_temporary_store: ContextVar[Store | None] = ContextVar("temporary_store", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed only once.

    The files are kept until the enclosing ``temporary_results`` context or Spark exits.
    """
    if store := _temporary_store.get():
        return store(df)
    path = f"{get_shared_root(df.sparkSession).rstrip('/')}/result-{uuid.uuid4().hex}"
    materialized_df = _write_and_reload(df, path)
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    counter = itertools.count()
    with scratch_folder(spark) as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{next(counter)}")


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the results materialized in this context on exit. Write any output before exiting."""
    with scratch_tables(spark) as store:
        token = _temporary_store.set(store)
        try:
            yield
        finally:
            _temporary_store.reset(token)


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_key: str | list[str],
    store: Store,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to an aggregate on a potentially skewed ``join_key``.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle, which
    requires materializing the aggregate first. The aggregate grows with the input, so it is not
    broadcast.
    """
    return df.join(store(summary_df).hint("merge"), join_key, how)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # Shuffle files are not read again once the table is written. Without eager cleanup, they would
    # use executor disk space until the next garbage collection.
    spark = df.sparkSession
    with default_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
