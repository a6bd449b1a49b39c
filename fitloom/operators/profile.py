"""Column statistics, each computed in a single scan that shuffles only partial aggregates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fitloom.functions.names import column
from fitloom.functions.numeric import finite, mean, population_deviation
from fitloom.operators.columns import numeric_columns

_SKETCHES_PER_MERGE = 256


def group_means(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str] | None = None,
    count: str = "n",
) -> DataFrame:
    """Return the row count and the mean of each feature's finite values per group."""
    features = features or numeric_columns(df, excluding=by)
    means = (F.avg(finite(name)).alias(name) for name in features)
    return df.groupBy(*map(column, by)).agg(F.count("*").alias(count), *means)


def column_profile(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Return one row per feature with null, NaN and infinity counts and finite-value statistics.

    ``deviation`` is the population standard deviation. For a constant column, the mean is exactly
    the constant and the deviation is exactly 0.
    """
    features = features or numeric_columns(df)
    raw_cols = {
        f"raw{i}": column(name).cast("double") for i, name in enumerate(features)
    }
    finite_cols = {f"value{i}": finite(name) for i, name in enumerate(raw_cols)}

    def build_summary(feature: str, raw_col: str, finite_col: str) -> Column:
        counts = (
            F.count("*"),
            F.count(raw_col),
            F.count_if(F.isnan(raw_col)),
            F.count(finite_col),
        )
        stats = (
            F.min(finite_col),
            F.max(finite_col),
            mean(finite_col),
            population_deviation(finite_col),
        )
        return F.struct(F.lit(feature), *counts, *stats)

    # A global aggregation over the wide table is much faster than unpivoting the columns first.
    summaries = (
        df.withColumns(raw_cols)
        .withColumns(finite_cols)
        .agg(
            F.array(*map(build_summary, features, raw_cols, finite_cols)).alias(
                "summaries"
            )
        )
        .select(F.inline("summaries"))
        .toDF(
            "feature",
            "n",
            "n_present",
            "n_nan",
            "n_finite",
            "low",
            "high",
            "mean",
            "deviation",
        )
    )
    return summaries.selectExpr(
        "feature",
        "n - n_present AS n_null",
        "n_nan",
        "n_present - n_nan - n_finite AS n_infinite",
        "n_finite",
        "low AS min_value",
        "high AS max_value",
        "if(low = high, low, mean) AS mean",
        "if(low = high, 0D, deviation) AS deviation",
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, data type and null counts.

    Also reports the min, max and mean of the finite values for numeric columns, and the total
    character count for string columns.
    """
    numeric_cols = numeric_columns(df)

    def build_summary(position: int, name: str, dtype: str) -> Column:
        finite_value = (
            finite(name) if name in numeric_cols else F.lit(None).cast("double")
        )
        n_chars = (
            F.zeroifnull(F.sum(F.length(column(name))))
            if dtype == "string"
            else F.lit(None)
        )
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("inferred_type"),
            F.count(column(name)).alias("n_present"),
            F.count_if(column(name).isNull()).alias("n_missing"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            mean(finite_value).alias("mean"),
            n_chars.cast("bigint").alias("n_chars"),
        )

    summaries = (
        build_summary(position, *field) for position, field in enumerate(df.dtypes)
    )
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def summarize_columns(
    df: DataFrame, features: Sequence[str], **aggregates
) -> dict[str, Row]:
    """Apply named aggregate functions to each feature's finite values and collect the results."""
    finite_df = df.select(
        *(finite(name).alias(f"x{i}") for i, name in enumerate(features))
    )

    def build_summary(i: int) -> Column:
        return F.struct(
            *(agg_fn(f"x{i}").alias(name) for name, agg_fn in aggregates.items())
        )

    return dict(
        zip(features, finite_df.agg(*map(build_summary, range(len(features)))).first())
    )


def approx_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Sequence[float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return each group's percentiles, accurate to ``rank_error``, and its exact count ``n``.

    Every task reduces its rows to sketches, so large groups do not cause skew. Sketches are merged
    a few hundred at a time and queried at evenly spaced ranks, and the percentiles are selected
    from those weighted values. Each of the two stages gets half of the error budget.
    """
    group_cols = list(map(column, by))
    n_points = math.ceil(2 / rank_error)
    ranks = F.expr(
        f"array({', '.join(f'{i / n_points}D' for i in range(1, n_points + 1))})"
    )
    weighted = (
        df.withColumn("_merge", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy(*group_cols, "_merge")
        .agg(
            F.count(column(value_col)).alias("_weight"),
            F.percentile_approx(column(value_col), ranks, n_points).alias("_values"),
        )
        .select(*group_cols, "_weight", F.explode("_values").alias(value_col))
    )
    window = Window.partitionBy(*group_cols).orderBy(column(value_col))
    cum_weight = F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, 0))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = weighted.withColumns(
        {"_up_to": cum_weight, "_total": F.sum("_weight").over(full_window)}
    )

    def contains_percentile(percentile: Column) -> Column:
        target_rank = F.greatest(F.col("_total") * (percentile / 100), F.lit(1))
        return (F.col("_up_to") - F.col("_weight") < target_rank) & (
            target_rank <= F.col("_up_to")
        )

    matched = F.explode(F.filter(F.lit(list(percentiles)), contains_percentile)).alias(
        "percentile"
    )
    n = F.expr(f"_total DIV {n_points}").alias("n")
    return cumulative.select(*group_cols, matched, n, column(value_col))
