"""Pairwise class separability of individual features, measured by AUC."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fitloom.functions.names import column
from fitloom.operators.columns import unpivot_features
from fitloom.sources.small import create_local_df


def class_separation(
    df: DataFrame, features: Sequence[str], label: str, classes: Sequence[int]
) -> DataFrame:
    """Return ``feature, class_a, class_b, n_a, n_b, auc`` for every feature and pair of classes.

    ``auc`` is the probability that a ``class_b`` value exceeds a ``class_a`` value, with ties
    counted as half; it is null if either class has no values. It is exact and needs no cross join:
    the Mann-Whitney U statistic comes from cumulative counts over the sorted distinct values.
    These are range-partitioned, so no task sorts an entire feature. Pairs within a partition are
    counted locally, and pairs across partitions are derived from the partition totals.
    """
    pairs = list(combinations(range(len(classes)), 2))
    count_cols = [f"n{i}" for i in range(len(classes))]
    totals = [F.sum(name).alias(name) for name in count_cols]

    value_counts = (
        unpivot_features(
            df.filter(column(label).isin(*classes)), features, keep=[label]
        )
        .groupBy("feature", "value")
        .agg(
            *(
                F.count_if(column(label) == code).alias(c)
                for code, c in zip(classes, count_cols)
            )
        )
        .repartitionByRange("feature", "value")
        .withColumn("range", F.spark_partition_id())
    )

    def partial_u_statistic(a: int, b: int) -> Column:
        contribution = F.col(f"n{b}") * (F.col(f"n{a}_before") + F.col(f"n{a}") / 2)
        return F.sum(contribution).alias(f"wins{a}_{b}")

    def total_u_statistic(a: int, b: int) -> Column:
        contribution = F.col(f"wins{a}_{b}") + F.col(f"n{b}") * F.col(f"n{a}_before")
        return F.sum(contribution).alias(f"wins{a}_{b}")

    def build_auc_struct(a: int, b: int) -> Column:
        n_a = F.coalesce(f"n{a}", F.lit(0))
        n_b = F.coalesce(f"n{b}", F.lit(0))
        return F.struct(
            F.lit(classes[a]).cast("bigint").alias("class_a"),
            F.lit(classes[b]).cast("bigint").alias("class_b"),
            n_a.alias("n_a"),
            n_b.alias("n_b"),
            F.try_divide(f"wins{a}_{b}", n_a.cast("double") * n_b).alias("auc"),
        )

    range_window = Window.partitionBy("feature", "range").orderBy("value")
    per_range = (
        _with_cumulative_counts(value_counts, count_cols, range_window)
        .groupBy("feature", "range")
        .agg(*totals, *(partial_u_statistic(*pair) for pair in pairs))
    )
    per_feature = (
        _with_cumulative_counts(
            per_range, count_cols, Window.partitionBy("feature").orderBy("range")
        )
        .groupBy("feature")
        .agg(*totals, *(total_u_statistic(*pair) for pair in pairs))
    )
    return (
        create_local_df(df.sparkSession, zip(features), "feature string")
        .join(per_feature, "feature", "left")
        .select(
            "feature", F.inline(F.array(*(build_auc_struct(*pair) for pair in pairs)))
        )
    )


def _with_cumulative_counts(
    df: DataFrame, count_cols: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Add each count's sum over the preceding rows, as a double since products overflow bigint."""
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            f"{c}_before": (F.sum(c).over(frame) - F.col(c)).cast("double")
            for c in count_cols
        }
    )
