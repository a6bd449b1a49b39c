"""Profile a wide feature matrix stored as an array column instead of named columns."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.correlation import list_correlations
from fitloom.sources.tables import read_table


def wide_matrix_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of embedding dimensions."""
    return list_correlations(read_table(spark, data_dir, "embeddings"), "embedding")


WIDE_MATRIX_CORRELATIONS_SQL = """
    WITH cells AS (
        SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS position,
               unnest(embedding)::DOUBLE AS value
        FROM embeddings),
    pairs AS (
        SELECT x.position AS position_x, y.position AS position_y,
               CASE WHEN isfinite(x.value) AND isfinite(y.value) THEN x.value END AS a,
               CASE WHEN isfinite(x.value) AND isfinite(y.value) THEN y.value END AS b
        FROM cells x JOIN cells y ON x.vec_id = y.vec_id AND x.position < y.position)
    SELECT position_x, position_y, count(a) AS n_pairs,
           CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
    FROM pairs GROUP BY ALL"""
