"""CSV ingestion and export for house sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from fitloom.functions.csv_text import as_double, as_string
from fitloom.functions.numeric import finite
from fitloom.operators.columns import rename_columns
from fitloom.operators.csv_records import OK, infer_field_types, parse_records
from fitloom.plans.houses.data import NUMERIC_COLUMNS, read_houses
from fitloom.plans.runs import open_run
from fitloom.plans.sql_parts import format_each, finite_sql
from fitloom.sources.csv_files import read_csv, read_written_csv, write_csv
from fitloom.sources.folders import OutputFolder
from fitloom.sources.tables import read_table

# Maps column names to housing CSV header names, in file order.
HEADER = {
    "income": "Avg. Area Income",
    "house_age": "Avg. Area House Age",
    "rooms": "Avg. Area Number of Rooms",
    "bedrooms": "Avg. Area Number of Bedrooms",
    "population": "Area Population",
    "price": "Price",
    "address": "Address",
}

RECORD_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in NUMERIC_COLUMNS]
    + [StructField("address", StringType())]
)
EXPORT_SCHEMA = StructType(
    [StructField("house_id", LongType())]
    + [StructField(HEADER[field.name], field.dataType) for field in RECORD_SCHEMA]
)


def house_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw records into typed columns with a status. See ``load_records`` for the outputs."""
    output = open_run(
        spark, data_dir, output_dir, "house_csv_ingest", ["house_records"]
    )
    parsed = parse_sales(read_table(spark, data_dir, "house_records"))
    return load_records(output, parsed).select("record_id", "status", *HEADER)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field per file, to show which files are clean."""
    records = read_table(spark, data_dir, "house_records")
    return infer_field_types(records, "csv_text", list(HEADER), by="file_name")


def csv_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the houses to the ``houses_csv`` folder and read them back, validating each header."""
    output = open_run(spark, data_dir, output_dir, "csv_file_round_trip", ["houses"])
    address = F.nullif("address", F.lit(""))
    houses = read_houses(spark, data_dir).select(
        "house_id", *map(finite, NUMERIC_COLUMNS), address
    )
    export_df = rename_columns(houses, EXPORT_SCHEMA.names)
    output.publish("houses_csv", lambda path: write_csv(export_df, path))
    reloaded_df = read_written_csv(spark, output.location("houses_csv"), EXPORT_SCHEMA)
    return rename_columns(reloaded_df, ["house_id", *HEADER])


def load_sales_file(spark: SparkSession, path: str) -> DataFrame:
    """Read typed sales from a CSV file of any size with a header row. Missing values become null.

    The file has no ID column, so each sale gets its zero-based record index as ``position``.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in HEADER.values()]
    )
    raw_df = read_csv(spark, path, string_schema, position="position")
    numeric_cols = (as_double(HEADER[name]).alias(name) for name in NUMERIC_COLUMNS)
    return raw_df.select(
        "position", *numeric_cols, as_string(HEADER["address"]).alias("address")
    )


def parse_sales(records: DataFrame) -> DataFrame:
    """Add a parse status and typed fields to raw records. Only rejected ones keep the raw text."""
    parsed = parse_records(records, "csv_text", RECORD_SCHEMA)
    return parsed.withColumn(
        "csv_text", F.when(F.col("status") != OK, F.col("csv_text"))
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == OK).drop("status", "csv_text")


def rejected(parsed: DataFrame) -> DataFrame:
    invalid_df = parsed.filter(F.col("status") != OK)
    return invalid_df.select(
        "record_id", "file_name", "csv_text", F.col("status").alias("reason")
    )


def load_records(output: OutputFolder, parsed: DataFrame) -> DataFrame:
    """Write the parsed records and read them back.

    ``records`` is written in one pass, partitioned by status, so ``records/status=ok`` is the
    typed table of accepted sales. Rows in the other partitions are also written to ``quarantine``.
    """
    records = output.write("records", parsed, partition_by=["status"])
    output.write("quarantine", rejected(records))
    return records


_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

FIELD_VALUES_SQL = f"""(
    SELECT record_id, file_name, field,
           CASE WHEN lower(trim(bare, ' ')) NOT IN ('', 'na', 'n/a', 'nan', 'null')
                THEN bare END AS value,
           CASE WHEN regexp_full_match(bare, '{_NUMBER_PATTERN}')
                THEN {finite_sql("try_cast(bare AS DOUBLE)")} END AS number
    FROM (SELECT *, CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS bare
          FROM (SELECT record_id, file_name,
                       unnest(regexp_extract(csv_text, '^{",".join([_FIELD_PATTERN] * 7)}$',
                                             {list(HEADER)}))
                FROM house_records
                WHERE regexp_full_match(csv_text, '{",".join([_FIELD_PATTERN] * 7)}'))
               UNPIVOT (raw FOR field IN ({", ".join(HEADER)}))))"""

PARSED_RECORDS_SQL = f"""
    WITH shaped AS (
        SELECT record_id,
               bool_and(field = 'address' OR value IS NULL OR number IS NOT NULL) AS readable,
               {format_each("max(number) FILTER (field = '{0}') AS {0}", NUMERIC_COLUMNS)},
               max(value) FILTER (field = 'address') AS address
        FROM {FIELD_VALUES_SQL} GROUP BY record_id)
    SELECT record_id,
           CASE WHEN readable THEN 'ok' WHEN NOT readable THEN 'bad_number'
                ELSE 'bad_shape' END AS status,
           {format_each("CASE WHEN readable THEN {0} END AS {0}", list(HEADER))}
    FROM house_records LEFT JOIN shaped USING (record_id)"""

FIELD_TYPES_SQL = f"""
    SELECT file_name, field, count(value) AS n_present, count(*) - count(value) AS n_missing,
           CASE WHEN count(try_cast(value AS BIGINT))
                     FILTER (regexp_full_match(value, ' *[+-]?[0-9]+ *')) = count(*) THEN 'bigint'
                WHEN count(number) = count(value) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM {FIELD_VALUES_SQL} GROUP BY file_name, field"""

EXPORTED_HOUSES_SQL = f"""
    SELECT house_id, {format_each(finite_sql("{0}") + " AS {0}", NUMERIC_COLUMNS)},
           nullif(address, '') AS address
    FROM houses"""
