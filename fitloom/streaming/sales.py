"""Streaming jobs for house sales and price estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import is_finite
from fitloom.operators.csv_records import BAD_NUMBER, BAD_SHAPE, OK
from fitloom.operators.joins import join_batch, prefilter_by_keys
from fitloom.plans.houses import ingest
from fitloom.plans.houses.estimates import ESTIMATE_ERRORS_SQL
from fitloom.plans.sql_parts import format_each
from fitloom.sources.shared import cached
from fitloom.streaming.runtime import Pace, StreamJob, deduplicate_stream

_STATUSES = (OK, BAD_SHAPE, BAD_NUMBER)
_MAX_LEAD_MICROSECONDS = 720 * 3_600 * 1_000_000
_ERRORS_SCHEMA = "estimate_id bigint, house_id bigint, model_name string, error double"


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest raw CSV records as they arrive and return record counts by file and status.

    Appends to ``accepted``, ``quarantine`` (with raw text and rejection reason) and ``tallies``.
    """
    job = StreamJob.open(spark, data_dir, output_dir, "stream_csv_ingest", pace)
    parsed = ingest.parse_sales(job.source("house_records"))
    transforms = {
        "accepted": ingest.accepted,
        "quarantine": ingest.rejected,
        "tallies": _count_records_by_file,
    }
    tables = {
        name: job.table(name, transform(parsed).schema)
        for name, transform in transforms.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, transform in transforms.items():
            tables[name].add(batch_id, transform(batch_df))

    job.each_batch(parsed, write_batch)
    counts = tables["tallies"].all_rows()
    return counts.groupBy("file_name").agg(
        *(F.sum(c).alias(c) for c in counts.columns[1:])
    )


def stream_estimate_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append the error of each estimate made in the 30 days up to its sale to ``errors``.

    Estimates and sales are both streams. ``sales`` stores every sale, and ``waiting`` buffers
    estimates that arrive before their sale. Tables are used instead of stream-stream join state,
    whose partitioning is fixed at the first start, so a house that becomes a hot key can be spread
    across many tasks. Both tables are incrementally compacted and range-partitioned by house;
    matched estimates are evicted from ``waiting`` during compaction.
    """
    job = StreamJob.open(spark, data_dir, output_dir, "stream_estimate_errors", pace)
    estimates = job.source("price_estimates")
    estimates = estimates.filter(is_finite("estimate") & F.isnotnull("estimated_at"))
    sales = job.source("houses").select("house_id", "sold_at", "price")
    sales = sales.filter(is_finite("price") & F.isnotnull("sold_at"))
    sales_table = job.lookup_table("sales", sales.schema, "house_id")
    pending_table = job.lookup_table(
        "waiting", estimates.schema, "house_id", "estimate_id"
    )
    errors_table = job.table("errors", _ERRORS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def join_sales(df: DataFrame) -> DataFrame:
            return join_batch(
                df, sales_table.before(batch_id + 1), "house_id", "estimate_id", "left"
            )

        def select_unmatched(df: DataFrame) -> DataFrame:
            return df.filter(F.isnull("price")).select(estimates.columns)

        new_sales = batch_df.filter(F.isnotnull("price")).select(sales.columns)
        sales_table.add(batch_id, new_sales)
        pending = prefilter_by_keys(
            pending_table.before(batch_id), new_sales, "house_id"
        )
        matched_pending = join_batch(pending, new_sales, "house_id", "estimate_id")
        with cached(join_sales(select_unmatched(batch_df))) as joined:
            pending_table.add(
                batch_id,
                select_unmatched(joined),
                still_needed=lambda df: select_unmatched(join_sales(df)),
            )
            errors_table.add(
                batch_id, _errors_within_window(joined.unionByName(matched_pending))
            )

    events = deduplicate_stream(estimates, "estimate_id").unionByName(
        sales, allowMissingColumns=True
    )
    job.each_batch(events, process_batch)
    return errors_table.all_rows()


def _errors_within_window(joined: DataFrame) -> DataFrame:
    lead_micros = F.unix_micros("sold_at") - F.unix_micros("estimated_at")
    return joined.filter(lead_micros.between(0, _MAX_LEAD_MICROSECONDS)).select(
        "estimate_id",
        "house_id",
        "model_name",
        (F.col("estimate") - F.col("price")).alias("error"),
    )


def _count_records_by_file(parsed: DataFrame) -> DataFrame:
    counts = (
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in _STATUSES
    )
    return parsed.groupBy("file_name").agg(F.count("*").alias("n_records"), *counts)


FILE_RECORD_COUNTS_SQL = f"""
    SELECT file_name, count(*) AS n_records,
           {format_each("count(*) FILTER (status = '{0}') AS n_{0}", _STATUSES)}
    FROM ({ingest.PARSED_RECORDS_SQL}) JOIN house_records USING (record_id) GROUP BY file_name"""

ESTIMATE_ERRORS_WITHIN_WINDOW_SQL = f"""
    SELECT estimate_id, house_id, model_name, error FROM {ESTIMATE_ERRORS_SQL}
    WHERE epoch_us(sold_at) - epoch_us(estimated_at) BETWEEN 0 AND {_MAX_LEAD_MICROSECONDS}"""
