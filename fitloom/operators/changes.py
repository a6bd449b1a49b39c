"""Change data capture (CDC): apply a log of full-row changes to a keyed table."""

from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.names import column
from fitloom.operators.columns import select_columns
from fitloom.operators.joins import prefilter_by_keys
from fitloom.sources.folders import OutputFolder
from fitloom.sources.shared import cached
from fitloom.sources.small import collect_at_most, create_local_df

ROWS_PER_FILE = 2_000_000

_VERSION_PREFIX = "version="
_MAX_FILES = 1_000_000


@dataclass(frozen=True)
class ChangeLog:
    """Change records that each upsert or delete the row with the same ``key``.

    The ``order`` columns determine the latest change per key, regardless of arrival order.
    ``withdrawn`` names the delete flag column.
    """

    rows: DataFrame
    key: str
    order: Sequence[str]
    withdrawn: str

    def winners(self, columns: Sequence[str]) -> DataFrame:
        """Return the latest change per key: ``columns``, then the order columns and delete flag.

        Partial aggregation deduplicates by key before the shuffle, so hot keys do not cause skew.
        """
        fields = [
            name for name in (*columns, *self.order, self.withdrawn) if name != self.key
        ]
        latest = F.max_by(
            F.struct(*map(column, fields)), F.struct(*map(column, self.order))
        )
        latest_df = self.rows.groupBy(column(self.key)).agg(latest.alias("_winner"))
        return latest_df.select(column(self.key), "_winner.*")


def apply_changes(base_df: DataFrame, log: ChangeLog) -> DataFrame:
    """Apply the change log to ``base_df``. A change always overrides the existing row."""
    latest_df = log.winners(base_df.columns)
    upserts_df = select_columns(
        latest_df.filter(~column(log.withdrawn)), base_df.columns
    )
    return base_df.join(latest_df, log.key, "left_anti").unionByName(upserts_df)


def merge_changes(
    store: OutputFolder,
    base_df: DataFrame,
    log: ChangeLog,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Merge a batch of changes into the table in ``store`` and return its current rows.

    An empty store is initialized from ``base_df``, range-partitioned by key. Merges are
    copy-on-write: each version holds the ``rows`` of the files affected by its batch, plus a
    ``manifest`` of the earlier files that are still active. Versions are published atomically, so
    an interrupted merge leaves the previous version intact. A batch with no new changes publishes
    nothing. Stored rows, including tombstones, retain the order columns of their last change, so
    batches may arrive out of order.
    """
    latest_df = log.winners(base_df.columns)
    version = max(store.numbers(_VERSION_PREFIX), default=0)

    def read_files(files: Sequence[str]) -> DataFrame:
        return store.spark.read.schema(latest_df.schema).parquet(
            *map(store.location, files)
        )

    def publish(
        existing_df: DataFrame, changes_df: DataFrame, unchanged_files: Sequence[str]
    ) -> None:
        unchanged_df = existing_df.join(changes_df, log.key, "left_anti")
        merged_df = unchanged_df.unionByName(changes_df, allowMissingColumns=True)
        merged_df = merged_df.repartitionByRange(column(log.key)).sortWithinPartitions(
            column(log.key)
        )
        manifest_df = create_local_df(
            store.spark, zip(unchanged_files), "file string"
        ).coalesce(1)

        def write(path: str) -> None:
            merged_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{path}/rows"
            )
            manifest_df.write.parquet(f"{path}/manifest")

        store.publish(f"{_VERSION_PREFIX}{version + 1}", write)

    with cached(latest_df):
        if version:
            files = _list_version_files(store, version)
            with cached(
                _filter_newer_changes(latest_df, read_files(files), log)
            ) as newer_df:
                file_rows = collect_at_most(
                    newer_df.select("_file").distinct(), _MAX_FILES, "files"
                )
                if affected_files := {name for (name,) in file_rows}:
                    existing_df = read_files(
                        [file for file in files if basename(file) in affected_files]
                    )
                    unchanged_files = [
                        file for file in files if basename(file) not in affected_files
                    ]
                    publish(existing_df, newer_df.drop("_file"), unchanged_files)
        else:
            publish(base_df.withColumn(log.withdrawn, F.lit(False)), latest_df, [])
    snapshot_df = read_files(
        _list_version_files(store, max(store.numbers(_VERSION_PREFIX)))
    )
    return select_columns(snapshot_df.filter(~column(log.withdrawn)), base_df.columns)


def _list_version_files(store: OutputFolder, version: int) -> list[str]:
    """List the data files of a version, as paths relative to the store."""
    version_dir = f"{_VERSION_PREFIX}{version}"
    manifest_rows = collect_at_most(
        store.read(f"{version_dir}/manifest"), _MAX_FILES, "files"
    )
    new_files = store.read(f"{version_dir}/rows").inputFiles()
    return [file for (file,) in manifest_rows] + [
        f"{version_dir}/rows/{basename(file)}" for file in new_files
    ]


def _filter_newer_changes(
    latest_df: DataFrame, stored_df: DataFrame, log: ChangeLog
) -> DataFrame:
    """Drop stale changes, and add the ``_file`` of the row each remaining one replaces, if any."""
    order = F.struct(*map(column, log.order))
    file = F.col("_metadata.file_name")
    applied_df = stored_df.select(
        column(log.key), order.alias("_applied"), file.alias("_file")
    )
    # Unchanged base rows have null order columns, which sort before any other value.
    is_newer = F.isnull("_applied") | (order > F.col("_applied"))
    joined_df = latest_df.join(
        prefilter_by_keys(applied_df, latest_df, log.key), log.key, "left"
    )
    return joined_df.filter(is_newer).drop("_applied")
