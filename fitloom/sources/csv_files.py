"""Lossless reading and writing of RFC 4180 CSV files with headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.functions.csv_text import as_bigint, as_double, as_string
from fitloom.functions.names import column
from fitloom.sources.csv_ranges import read_records
from fitloom.sources.folders import OutputFolder
from fitloom.sources.shared import scratch_folder

# Override Spark's default backslash/NUL escaping and whitespace trimming to follow RFC 4180.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

LINE_END = "\n"
DELIMITERS = (",", ";", "\t", "|")
# ``from_csv`` treats this character as end of input unless it is quoted.
_END_SENTINEL = "\uffff"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
    line_end: str = LINE_END,
    position: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Read CSV files with headers, failing on any record that does not match the schema.

    Each file's header is validated against the column names. Without a ``schema``, an extra pass
    infers each column as bigint, double or string, treating 'NA', 'null' and similar as missing.

    Large files are split across tasks, even if quoted fields contain line breaks. Disabling
    ``multiline`` skips the pass that finds record boundaries, but requires single-line records.
    The default ``line_end`` handles both LF and CRLF. If ``position`` is set, a leading column of
    that name holds a zero-based record index across all files in path order. ``delimiter`` must be
    one of ``DELIMITERS``.
    """
    df = _read_native_csv(spark, path, schema, multiline, delimiter)
    columns = df.columns
    if multiline or position:
        parsed_df = _parse_records(
            read_records(spark, path, line_end, delimiter), df.schema, delimiter
        )
        df = _flatten_fields(_fail_on_malformed(parsed_df), columns, position)
    return _with_inferred_types(df, columns) if schema is None else df


def load_csv(
    output: OutputFolder,
    path: str,
    schema: StructType | str | None = None,
    line_end: str = LINE_END,
    position: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Load CSV files into ``rows``, parsing like ``read_csv`` but quarantining malformed records.

    Records with the wrong field count or a value of the wrong type go to ``quarantine`` with their
    ``file``, ``number`` within that file, ``position`` and raw ``record``, and are excluded from
    type inference. Files are parsed once, even without a ``schema``, and a completed load is
    skipped on rerun. A mismatched header or an unterminated quoted field still fails the load.
    """
    if output.has("rows"):
        return output.read("rows")
    spark = output.spark
    metadata_cols = ("file", "number", "position")
    read_schema = _read_native_csv(spark, path, schema, True, delimiter).schema
    parsed_df = _parse_records(
        read_records(spark, path, line_end, delimiter), read_schema, delimiter
    )
    corrupt_record = F.when(F.isnotnull("row.unread"), F.col("record")).alias("record")
    with scratch_folder(spark) as scratch_dir:
        parsed_df = OutputFolder(spark, scratch_dir).write(
            "parsed", parsed_df.select(*metadata_cols, corrupt_record, "row")
        )
        output.write("quarantine", parsed_df.filter(F.isnotnull("record")).drop("row"))
        valid_df = _flatten_fields(
            parsed_df.filter(F.isnull("record")), read_schema.names, position
        )
        typed_df = (
            _with_inferred_types(valid_df, read_schema.names)
            if schema is None
            else valid_df
        )
        return output.write("rows", typed_df)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``. The files are small, so each is read once by one task."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.csv(path, schema=schema, enforceSchema=False, lineSep=LINE_END)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV files with headers to a new directory, each small enough for one task to read."""
    df.write.options(
        **_CSV_OPTIONS, lineSep=LINE_END, maxRecordsPerFile=rows_per_file
    ).csv(path)


def _read_native_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    multiline: bool,
    delimiter: str,
) -> DataFrame:
    """Read with Spark's built-in CSV reader. Without a ``schema``, all columns are strings."""
    if delimiter not in DELIMITERS:
        raise ValueError(
            f"expected one of {DELIMITERS} as delimiter, found {delimiter!r}"
        )
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=delimiter, multiLine=multiline, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, enforceSchema=False)


def _parse_records(
    records_df: DataFrame, schema: StructType, delimiter: str
) -> DataFrame:
    """Validate and drop the headers, then parse each remaining record into a ``row`` struct.

    Fields are named by position. A trailing ``unread`` field is null if the record matches the
    schema.
    """
    field_to_column = _positional_field_names(schema.names)
    options = _CSV_OPTIONS | {"sep": delimiter, "columnNameOfCorruptRecord": "unread"}

    def parse_fields(data_types: list[str]) -> Column:
        ddl = ", ".join(
            map(" ".join, zip([*field_to_column, "unread"], [*data_types, "string"]))
        )
        return F.from_csv(_quote_end_sentinels(delimiter), ddl, options)

    header = parse_fields(["string"] * len(schema))
    name_matches = F.array(
        *(
            F.lower(header[field]) == name.lower()
            for field, name in field_to_column.items()
        )
    )
    is_invalid_header = (
        F.array_contains(name_matches, False) | header.unread.isNotNull()
    )
    is_data = F.when(F.col("number") > 0, True).when(
        is_invalid_header, _raise_record_error("is a foreign header")
    )
    typed_row = parse_fields([field.dataType.simpleString() for field in schema])
    return records_df.filter(is_data).withColumn("row", typed_row)


def _fail_on_malformed(parsed_df: DataFrame) -> DataFrame:
    is_valid = F.isnull("row.unread")
    row = F.when(is_valid, F.col("row")).otherwise(
        _raise_record_error("does not fit the schema")
    )
    # Explode a single-element array so that column pruning cannot remove the check.
    return parsed_df.withColumn("row", F.explode(F.array(row)))


def _flatten_fields(
    parsed_df: DataFrame, columns: list[str], position: str | None
) -> DataFrame:
    position_cols = [F.col("position").alias(position)] if position else []
    data_cols = (
        parsed_df.row[field].alias(name)
        for field, name in _positional_field_names(columns).items()
    )
    return parsed_df.select(*position_cols, *data_cols)


def _positional_field_names(columns: list[str]) -> dict[str, str]:
    return {f"field{i}": name for i, name in enumerate(columns)}


def _raise_record_error(reason: str) -> Column:
    message = f"record %d of %s {reason}: %.200s"
    return F.raise_error(F.format_string(message, "number", "file", "record"))


def _quote_end_sentinels(delimiter: str) -> Column:
    def quote_if_needed(field: Column) -> Column:
        quoted_field = F.format_string(
            '"%s"', F.replace(field, F.lit('"'), F.lit('""'))
        )
        needs_quoting = field.contains(_END_SENTINEL) & ~field.startswith('"')
        return F.when(needs_quoting, quoted_field).otherwise(field)

    record = F.col("record")
    field_pattern = f'((?:"[^"]*")*+[^{delimiter}]*+)[{delimiter}]'
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(delimiter)), F.lit(field_pattern)
    )
    escaped_record = F.array_join(F.transform(fields, quote_if_needed), delimiter)
    return F.when(record.contains(_END_SENTINEL), escaped_record).otherwise(record)


def _with_inferred_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Infer the type of each given string column and cast it to bigint, double or string.

    Spark's built-in inference supports only one null marker and falls back to string for columns
    that contain others.
    """

    def count_parseable(name: str) -> Column:
        parseable_counts = (
            F.count(convert(name)) for convert in (as_string, as_double, as_bigint)
        )
        return F.array(F.count("*"), *parseable_counts)

    def cast_column(
        name: str, n_rows: int, n_non_null: int, n_numeric: int, n_integers: int
    ) -> Column:
        if n_integers == n_rows:
            return as_bigint(name)
        return as_double(name) if n_numeric == n_non_null else as_string(name)

    column_counts = zip(columns, df.agg(*map(count_parseable, columns)).first())
    passthrough_cols = (column(name) for name in df.columns if name not in columns)
    return df.select(
        *passthrough_cols,
        *(cast_column(name, *counts).alias(name) for name, counts in column_counts),
    )
