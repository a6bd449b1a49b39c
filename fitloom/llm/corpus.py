"""Corpus table access and column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.tables import table_path

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Replaces a null id in a row key so that those rows sort last.
NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory, such as ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_utf8(name: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def row_key() -> Column:
    """Build a document's join key from its id and the hash of its text."""
    non_null_id = F.coalesce(doc_id(), F.lit(NULL_ID_SENTINEL))
    # Stored keys are read back with nullable fields. If nullability differs, a join casts one side
    # and then shuffles it, even if it is already partitioned by key.
    return F.struct(non_null_id, F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest all columns in ``row`` to avoid collisions with temporary columns."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def exclude_keys(keyed_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``to_keyed_rows`` output with the excluded keys and restore its original columns."""
    return keyed_df.join(excluded_df.select("key"), "key", "left_anti").select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark re-evaluates or copies an outer expression for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
