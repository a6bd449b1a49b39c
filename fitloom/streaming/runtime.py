"""Shared streaming utilities: sources, deduplication, and exactly-once sinks.

No watermarks are set, because rows must be processed no matter how late they arrive. State
therefore grows with the number of distinct IDs, and is stored in RocksDB instead of on the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fitloom.session import default_settings
from fitloom.sources.folders import OutputFolder
from fitloom.sources.shared import cached, resolve_hadoop_path
from fitloom.sources.small import create_local_df
from fitloom.sources.tables import stream_table

_BATCH, _RUN = "batch=", "run="

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. With ``every`` set, e.g. '1 minute', a job polls for files until stopped.

    Without an interval, it processes all available files and returns.
    """

    every: str | None = None
    batch_bytes: int = 64 << 30


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per micro-batch. Writes are idempotent when a batch is replayed."""

    folder: OutputFolder
    schema: StructType | str

    def add(self, batch_id: int, df: DataFrame) -> None:
        self.folder.write(f"{_BATCH}{batch_id}", df)

    def all_rows(self, before: int | None = None) -> DataFrame:
        """Read all batches, for tables where each batch appends rows."""
        if not self.folder.numbers(_BATCH):
            return self._scan(None)
        df = self._scan(self.folder.path)
        return (df if before is None else df.filter(df["batch"] < before)).drop("batch")

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        batch_ids = [
            n for n in self.folder.numbers(_BATCH) if before is None or n < before
        ]
        return self._scan(
            self.folder.location(f"{_BATCH}{batch_ids[-1]}") if batch_ids else None
        )

    def _scan(self, path: str | None) -> DataFrame:
        if path is None:
            return create_local_df(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(path)


@dataclass(frozen=True)
class LookupTable:
    """A table that every micro-batch appends to and queries, stored as runs sorted by ``order``.

    Runs are compacted following the carries of a binary counter, so n batches leave at most
    log2(n) + 1 runs, and a row is rewritten at most that many times. Run names are derived from n
    without listing files. A compacted run is deleted once no replay can need it, but only if this
    instance wrote it.
    """

    folder: OutputFolder
    schema: StructType
    order: Sequence[str]
    _written: set[int] = field(default_factory=set)

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches before ``batch_id``."""
        return self._scan(_active_run_ids(batch_id))

    def add(
        self,
        batch_id: int,
        df: DataFrame,
        still_needed: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a batch idempotently. ``still_needed`` filters older rows during compaction."""
        run_name = f"{_RUN}{batch_id + 1}"
        old_runs = _active_run_ids(batch_id)
        new_runs = _active_run_ids(batch_id + 1)
        if not self.folder.has(run_name):
            if old_runs - new_runs:
                existing_df = self._scan(old_runs - new_runs)
                df = df.unionByName(
                    still_needed(existing_df) if still_needed else existing_df
                )
                df = df.repartitionByRange(*self.order)
            self.folder.write(run_name, df.sortWithinPartitions(*self.order))
            self._written.add(batch_id + 1)
        for run_id in self._written - old_runs - new_runs:
            fs, run_path = resolve_hadoop_path(
                self.folder.spark, self.folder.location(f"{_RUN}{run_id}")
            )
            fs.delete(run_path, True)
            self._written.remove(run_id)

    def _scan(self, run_ids: set[int]) -> DataFrame:
        if not run_ids:
            return create_local_df(self.folder.spark, [], self.schema)
        paths = (self.folder.location(f"{_RUN}{run_id}") for run_id in run_ids)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class StreamJob:
    """A single streaming query. Offsets and state are stored in ``checkpoint`` alongside its
    tables, so restarting with the same output folder resumes the query."""

    data_dir: str
    output: OutputFolder
    pace: Pace

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        job_name: str,
        trigger: Pace,
    ) -> "StreamJob":
        return cls(data_dir, OutputFolder.open(spark, output_dir, job_name), trigger)

    def source(self, table_name: str) -> DataFrame:
        return stream_table(
            self.output.spark, self.data_dir, table_name, self.pace.batch_bytes
        )

    def table(self, name: str, schema: StructType | str) -> BatchTable:
        return BatchTable(self.output.child(name), schema)

    def lookup_table(
        self, name: str, schema: StructType, *sort_cols: str
    ) -> LookupTable:
        return LookupTable(self.output.child(name), schema, sort_cols)

    def append(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Write the stream to a table with Spark's file sink, then read the table back."""
        path = self.output.location(name)
        self._run(stream_df.writeStream.format("parquet").option("path", path))
        return self.output.spark.read.schema(stream_df.schema).parquet(path)

    def each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Run the query, calling ``handler`` with each micro-batch and its batch ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State is only committed once the whole batch is materialised, even on a replay.
            with cached(batch_df):
                batch_df.count()
                handler(batch_df, batch_id)

        self._run(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def _run(self, writer: DataStreamWriter) -> None:
        if self.pace.every:
            writer = writer.trigger(processingTime=self.pace.every)
        else:
            writer = writer.trigger(availableNow=True)
        # The query copies the session config when it starts.
        with default_settings(self.output.spark, _STATE_DEFAULTS):
            query = writer.start(checkpointLocation=self.output.location("checkpoint"))
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate an at-least-once stream by ``id_col``.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task. Deduplicating within
    each Arrow batch first cuts the rows shuffled for a hot key by a factor of thousands.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )


def _active_run_ids(n_batches: int) -> set[int]:
    """Return the run IDs covering ``n_batches`` batches. An ID is its run's last batch ID plus 1."""
    return {n_batches >> bit << bit for bit in range(n_batches.bit_length())}
