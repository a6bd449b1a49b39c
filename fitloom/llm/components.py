"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.storage import Store, join_summary


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return each non-root ``node`` with its component's smallest node (the root) as ``parent``.

    Every edge must point from a ``node`` to a smaller ``parent``. Adjacency lists are never
    collected: minima are aggregated in two phases, and adaptive query execution splits joins
    that are skewed by high-degree nodes.
    """
    edges = store(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges, store)), store))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, as_child, as_parent)"
    )
    counts = roles.groupBy("node").agg(
        (F.sum("as_child") + F.max("as_parent")).alias("duties")
    )
    return counts.filter("duties > 1").isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_summary(edges, grandparents, "parent", store, "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Link each node and all its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_summary(edges, _get_min_parents(edges), "node", store)
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()
