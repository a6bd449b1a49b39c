"""Output directories with atomic, write-once entries.

Each entry is written to a hidden staging path and then renamed. An existing entry is therefore
always complete, reruns skip it, and nothing is overwritten. Like Structured Streaming checkpoints,
this requires a shared file system with atomic directory renames.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.shared import resolve_hadoop_path, get_shared_root
from fitloom.sources.small import collect_at_most, create_local_df

_log = logging.getLogger(__name__)

_INPUTS_SCHEMA = "job string, path string, files bigint, bytes bigint, modified bigint"
_MAX_INPUTS = 1_000


@dataclass(frozen=True)
class OutputFolder:
    """A directory of write-once entries, typically Parquet tables."""

    spark: SparkSession
    path: str

    @classmethod
    def open(
        cls, spark: SparkSession, path: str | None, job_name: str
    ) -> "OutputFolder":
        """Open ``path``, defaulting to a new directory for the job under the shared root."""
        path = (
            path
            or f"{get_shared_root(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
        )
        _log.info("%s writes to %s", job_name, path)
        return cls(spark, str(path).rstrip("/"))

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def child(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.location(name))

    def has(self, name: str) -> bool:
        fs, entry_path = resolve_hadoop_path(self.spark, self.location(name))
        return fs.exists(entry_path)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        fs, pattern = resolve_hadoop_path(self.spark, self.location(f"{prefix}[0-9]*"))
        names = (status.getPath().getName() for status in fs.globStatus(pattern) or ())
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Create the entry atomically using ``write_fn(path)``, unless it already exists."""
        if self.has(name):
            return
        staging_name = f"_staging-{uuid.uuid4().hex}"
        fs, staging_path = resolve_hadoop_path(self.spark, self.location(staging_name))
        try:
            write_fn(self.location(staging_name))
        except Exception:
            fs.delete(staging_path, True)
            raise
        renamed = fs.rename(
            staging_path, resolve_hadoop_path(self.spark, self.location(name))[1]
        )
        # If a concurrent writer created the target, the rename moves the staging directory into it.
        if not renamed or self.has(f"{name}/{staging_name}"):
            raise OSError(
                f"could not publish {self.location(name)}; is another run writing it?"
            )
        _log.info("published %s", self.location(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``df`` as a Parquet table unless it already exists, then read the table back."""
        output_df = df.coalesce(1) if df.isLocal() else df
        self.publish(name, output_df.write.partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(self.location(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Like ``write``, for a DataFrame that is expensive to build: reruns skip ``build_fn``."""
        return self.read(name) if self.has(name) else self.write(name, build_fn())

    def bind_inputs(self, job_name: str, paths: Sequence[str]) -> None:
        """Record the job name and input metadata on the first run; raise if a rerun differs."""
        current_inputs = {
            (job_name, *_get_path_stats(self.spark, path)) for path in paths
        }
        if not self.has("inputs"):
            self.write(
                "inputs", create_local_df(self.spark, current_inputs, _INPUTS_SCHEMA)
            )
            return
        recorded_inputs = collect_at_most(self.read("inputs"), _MAX_INPUTS, "inputs")
        if set(map(tuple, recorded_inputs)) != current_inputs:
            raise ValueError(
                f"{self.path} belongs to another job or other inputs; use a new one"
            )


def _get_path_stats(spark: SparkSession, path: str) -> tuple[str, int, int, int]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        status.getPath().toString(),
        summary.getFileCount(),
        summary.getLength(),
        status.getModificationTime(),
    )
