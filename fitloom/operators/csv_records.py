"""Parse raw CSV records, stored one per row so a malformed record cannot affect the others."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.functions import csv_text
from fitloom.functions.names import column

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

_CONVERTERS = {
    "double": csv_text.as_double,
    "bigint": csv_text.as_bigint,
    "string": csv_text.as_string,
}


def parse_records(df: DataFrame, text: str, schema: StructType) -> DataFrame:
    """Parse the ``text`` column, adding ``status`` and one column per schema field.

    ``status`` is 'bad_shape' for invalid quoting or a wrong field count, 'bad_number' if a
    non-missing numeric field cannot be parsed, and 'ok' otherwise. Missing values become null, as
    do all fields of a record that is not 'ok'. Supported types are double, bigint and string.
    """
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    if unsupported := sorted(set(dtypes.values()) - set(_CONVERTERS)):
        raise ValueError(f"cannot read CSV fields as {', '.join(unsupported)}")
    raw_cols = {
        f"_text{i}": csv_text.unquote_field(F.get("_fields", i))
        for i in range(len(dtypes))
    }
    sources = dict(zip(dtypes, raw_cols))
    typed_cols = {
        name: _CONVERTERS[dtype](sources[name]) for name, dtype in dtypes.items()
    }
    is_parsed = reduce(
        and_,
        (
            F.isnotnull(column(name)) | csv_text.is_missing_value(sources[name])
            for name in dtypes
        ),
    )
    status = (
        F.when(F.isnull("_fields"), BAD_SHAPE).when(is_parsed, OK).otherwise(BAD_NUMBER)
    )
    is_valid = F.col("status") == OK
    return (
        _with_fields(df, text, len(dtypes))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("status", status)
        .select(
            *map(column, df.columns),
            "status",
            *(F.when(is_valid, column(name)).alias(name) for name in dtypes),
        )
    )


def infer_field_types(
    df: DataFrame, text: str, names: Sequence[str], by: str
) -> DataFrame:
    """Infer types from well-formed records as ``<by>, field, n_present, n_missing, inferred_type``.

    A field is 'bigint' if all values are integers and none are missing, 'double' if all non-missing
    values are finite numbers, and 'string' otherwise.
    """
    counts_df = (
        _with_fields(df, text, len(names))
        .select(column(by), F.posexplode("_fields").alias("_at", "_quoted"))
        .withColumn("_text", csv_text.unquote_field("_quoted"))
        .withColumn("_number", csv_text.as_double("_text"))
        .groupBy(column(by), "_at")
        .agg(
            F.count("*").alias("n"),
            F.count("_number").alias("n_numbers"),
            F.count(
                F.when(
                    F.col("_number") == F.rint("_number"), csv_text.as_bigint("_text")
                )
            ).alias("n_integers"),
            F.count_if(F.isnull("_number") & csv_text.is_missing_value("_text")).alias(
                "n_missing"
            ),
        )
    )
    n_present = F.col("n") - F.col("n_missing")
    inferred_type = (
        F.when(F.col("n_integers") == F.col("n"), "bigint")
        .when(F.col("n_numbers") == n_present, "double")
        .otherwise("string")
    )
    return counts_df.select(
        column(by),
        F.get(F.lit(list(names)), "_at").alias("field"),
        n_present.alias("n_present"),
        "n_missing",
        inferred_type.alias("inferred_type"),
    )


def _with_fields(df: DataFrame, text: str, n_fields: int) -> DataFrame:
    """Add ``_fields``, an array of raw fields with quotes intact, or null for malformed records."""
    # Exploding a single-element array blocks predicate pushdown. Otherwise a later filter on
    # status would be pushed below the split and re-parse the record for each field it references.
    split_df = df.withColumn(
        "_fields", F.explode(F.array(csv_text.parse_leading_fields(text)))
    )
    is_well_formed = csv_text.is_well_formed(text, "_fields", n_fields)
    return split_df.withColumn("_fields", F.when(is_well_formed, F.col("_fields")))
