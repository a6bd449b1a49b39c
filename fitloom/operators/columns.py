"""Narrow (shuffle-free) transformations that rename, select and derive columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fitloom.functions.arrays import argmax, has_length
from fitloom.functions.labels import class_name
from fitloom.functions.names import column
from fitloom.functions.numeric import (
    finite,
    safe_multiply,
    safe_divide,
    truncate_to_long,
)


def numeric_columns(df: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    numeric = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric if name not in excluding]


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(df.columns) or len(set(names)) != len(names):
        raise ValueError(f"need {len(df.columns)} different names, got {list(names)}")
    return df.toDF(*names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns in the given order. Names may contain dots, spaces and backticks."""
    return df.select(*map(column, names))


def flatten_struct(
    df: DataFrame, struct: str, extra_cols: Mapping[str, Column]
) -> DataFrame:
    """Select a struct's fields, followed by ``extra_cols``, which replace fields of the same name.

    Nesting the input columns in a struct prevents name collisions with temporary columns.
    """
    names = (
        name
        for name in df.schema[struct].dataType.names
        if name.lower() not in extra_cols
    )
    struct_cols = (column(struct)[name].alias(name) for name in names)
    return df.select(
        *struct_cols, *(value.alias(name) for name, value in extra_cols.items())
    )


def expand_features(df: DataFrame, source: str, names: Sequence[str]) -> DataFrame:
    """Add one column per element of the array column ``source``.

    Missing elements become null. An array of the wrong length yields all nulls, since its
    element positions are unreliable.
    """
    values = F.when(has_length(source, len(names)), column(source))
    return df.withColumns(
        {name: finite(F.get(values, i)) for i, name in enumerate(names)}
    )


def pack_features(df: DataFrame, names: Sequence[str], out: str) -> DataFrame:
    """Add an array of the named columns, keeping missing values as null elements."""
    return df.withColumn(out, F.array(*map(finite, names)))


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the features to ``<keep>, feature, value``, with one row per finite value."""
    id_cols = list(map(column, keep))
    wide_df = df.select(*id_cols, *(finite(name).alias(name) for name in features))
    long_df = wide_df.unpivot(id_cols, list(map(column, features)), "feature", "value")
    return long_df.filter(F.col("value").isNotNull())


def decode_label(df: DataFrame, code: str, names: Sequence[str], out: str) -> DataFrame:
    """Add the name of each class code, or null if the code has no entry in ``names``."""
    return df.withColumn(out, class_name(code, names))


def encode_label(df: DataFrame, label: str, values: Sequence, out: str) -> DataFrame:
    """Add each label's index in ``values`` as its class code, or null for an unknown label."""
    position = F.array_position(F.lit(list(values)), column(label))
    return df.withColumn(out, F.nullif(position, F.lit(0)) - 1)


def with_product(df: DataFrame, left: str, right: str, out: str) -> DataFrame:
    """Add the product of two columns, or null where it is not a finite number."""
    return df.withColumn(out, safe_multiply(left, right))


def with_ratio(df: DataFrame, dividend: str, divisor: str, out: str) -> DataFrame:
    """Add the quotient of two columns, or null where it is not a finite number."""
    return df.withColumn(out, safe_divide(dividend, divisor))


def with_truncated(df: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Add columns truncated to integers; ``sources`` maps each output name to its input column."""
    return df.withColumns(
        {out: truncate_to_long(source) for out, source in sources.items()}
    )


def with_argmax(df: DataFrame, source: str, out: str) -> DataFrame:
    """Add the index of the largest element of an array column, taking the first on ties."""
    return df.withColumn(out, argmax(source))
