"""Small, deterministic samples for previewing a table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED, digest
from fitloom.functions.names import column
from fitloom.sources.small import collect_at_most, create_local_df

_MAX_CLASSES = 100_000


def head(df: DataFrame, key: str, n_rows: int = 5) -> DataFrame:
    """Return the rows with the smallest keys. Spark plans this as a top-k, not a full sort."""
    return df.orderBy(column(key)).limit(n_rows)


def stratified_sample(
    df: DataFrame, by: str, key: str, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ``n_rows`` rows with the smallest key digests from each class.

    Avoids sorting entire classes. A first scan finds the minimum number of leading zeros in each
    class's selected digests; only rows with at least that many, up to about 16 times ``n_rows``,
    are shuffled and ranked.
    """
    labelled = df.filter(column(by).isNotNull())
    hashed = labelled.withColumn("_digest", digest(key, seed)).withColumn(
        "_digits", F.length(F.ltrim("_digest", F.lit("0")))
    )
    n_shorter = F.sum("count").over(
        Window.partitionBy("_class").orderBy("_digits")
    ) - F.col("count")
    limits = (
        hashed.groupBy(column(by).alias("_class"), "_digits")
        .count()
        .withColumn("_shorter", n_shorter)
        .filter(F.col("_shorter") < n_rows)
        .groupBy("_class")
        .agg(F.max("_digits").alias("_limit"))
    )
    limit_rows = collect_at_most(limits, _MAX_CLASSES, "classes")
    within_limit = (column(by) == F.col("_class")) & (
        F.col("_digits") <= F.col("_limit")
    )
    rank = F.row_number().over(
        Window.partitionBy(column(by)).orderBy("_digest", column(key))
    )
    return (
        hashed.join(
            F.broadcast(create_local_df(df.sparkSession, limit_rows, limits.schema)),
            within_limit,
        )
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= n_rows)
        .select(*map(column, df.columns))
    )
