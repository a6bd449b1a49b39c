"""Helpers for shared cluster storage, caching and checkpointing."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a single-machine session gets a temporary folder, which is removed when the
    application ends. A cluster gets an error, because its executors could not see such a folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    path = tempfile.mkdtemp(prefix="fitloom-")
    sc.setCheckpointDir(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return sc.getCheckpointDir()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary directory path under the shared root and delete it on exit."""
    path = f"{get_shared_root(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def checkpointed(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df`` to shared storage and cache it for the duration of the ``with`` block.

    Partitions on a lost executor are reloaded instead of recomputed. Checkpointing also truncates
    the lineage, so the many jobs of an iterative fit do not each carry the original query plan.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    checkpoint_df = df.checkpoint()
    fs, checkpoint_path = resolve_hadoop_path(
        spark, checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    try:
        with cached(checkpoint_df):
            yield checkpoint_df
    finally:
        # Spark created this directory for the checkpoint above and does not clean it up by default.
        fs.delete(checkpoint_path, True)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
