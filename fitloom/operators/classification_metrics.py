"""Classification metrics. Rows are aggregated once, and the metrics are derived from the counts.

``by`` lists the grouping columns that identify a model or subset. Rows with a null label or
prediction are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax
from fitloom.functions.labels import class_name
from fitloom.functions.names import column
from fitloom.operators.split import TEST, TRAIN

MACRO = "macro avg"
WEIGHTED = "weighted avg"
ACCURACY = "accuracy"

_PROBABILITY_FLOOR = 1e-7

# Each confusion matrix is collected into a single row, so the number of classes is capped.
MAX_MATRIX_CLASSES = 1_000


def accuracy(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy per group as ``<by>, n, n_correct, accuracy``."""
    outcomes_df = _select_outcomes(df, label, prediction, by)
    n = F.count("*")
    n_correct = F.count_if(_is_correct())
    return outcomes_df.groupBy(*map(column, by)).agg(
        n.alias("n"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n).alias("accuracy"),
    )


def cross_entropy_and_accuracy(
    df: DataFrame,
    label: str,
    probabilities: str = "probabilities",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``<by>, n, loss, accuracy`` from probability arrays indexed by class code.

    The true class's probability is clipped to [1e-7, 1 - 1e-7], so that one confident mistake
    does not make the loss infinite. Arrays with a missing element are skipped.
    """
    p_true = F.get(column(probabilities), column(label).try_cast("int")).cast("double")
    clipped = F.least(
        F.greatest(p_true, F.lit(_PROBABILITY_FLOOR)), F.lit(1 - _PROBABILITY_FLOOR)
    )
    correct = (argmax(probabilities) == column(label)).cast("double")
    return (
        df.select(
            *map(column, by),
            (-F.log(clipped)).alias("_loss"),
            correct.alias("_correct"),
        )
        .filter(F.isnotnull("_correct"))
        .groupBy(*map(column, by))
        .agg(
            F.count("*").alias("n"),
            F.avg("_loss").alias("loss"),
            F.avg("_correct").alias("accuracy"),
        )
    )


def accuracy_gap(
    df: DataFrame,
    label: str,
    prediction: str = "prediction",
    split: str = "side",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``<by>, n_train, n_test, train_accuracy, test_accuracy, gap``.

    ``gap`` is training minus test accuracy; a large value indicates overfitting. If a split is
    empty, its accuracy and the gap are null.
    """
    outcomes_df = _select_outcomes(
        df.filter(column(split).isin(TRAIN, TEST)), label, prediction, [*by, split]
    )
    filters = {name: column(split) == name for name in (TRAIN, TEST)}
    correct = _is_correct().cast("double")
    return (
        outcomes_df.groupBy(*map(column, by))
        .agg(
            *(
                F.count_if(in_split).alias(f"n_{name}")
                for name, in_split in filters.items()
            ),
            *(
                F.avg(F.when(in_split, correct)).alias(f"{name}_accuracy")
                for name, in_split in filters.items()
            ),
        )
        .withColumn("gap", F.col("train_accuracy") - F.col("test_accuracy"))
    )


def outcome_counts(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Count the observed label and prediction pairs as ``<by>, actual, predicted, n``."""
    outcomes_df = _select_outcomes(df, label, prediction, by)
    return outcomes_df.groupBy(*map(column, by), "actual", "predicted").agg(
        F.count("*").alias("n")
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Zero-fill ``outcome_counts`` into a dense square matrix over all observed classes.

    Raises an error for more than ``MAX_MATRIX_CLASSES`` classes; the sparse counts have no limit.
    """
    group_cols = list(map(column, by))
    exploded_df = counts_df.select(
        *group_cols, "actual", "predicted", "n", _explode_class_codes()
    )
    within_limit = (
        F.dense_rank().over(Window.partitionBy(*group_cols).orderBy("code"))
        <= MAX_MATRIX_CLASSES
    )
    error = F.raise_error(
        f"a confusion matrix takes up to {MAX_MATRIX_CLASSES:,} classes"
    )
    exploded_df = exploded_df.withColumn(
        "n", F.when(within_limit, F.col("n")).otherwise(error)
    )
    cell = F.when(F.col("code") == F.col("actual"), F.struct("predicted", "n"))
    matrix_rows_df = exploded_df.groupBy(*group_cols, "code").agg(
        F.map_from_entries(F.collect_list(cell)).alias("cells")
    )
    matrices_df = matrix_rows_df.groupBy(*group_cols).agg(
        F.collect_list(F.struct(F.col("code").alias("actual"), "cells")).alias("matrix")
    )
    return (
        matrices_df.select(
            *group_cols, F.col("matrix.actual").alias("classes"), F.inline("matrix")
        )
        .withColumn("predicted", F.explode("classes"))
        .withColumn("n", F.coalesce(F.try_element_at("cells", "predicted"), F.lit(0)))
        .select(*group_cols, "actual", "predicted", "n")
    )


def with_class_names(counts_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``actual_name`` and ``predicted_name`` to the outcome counts."""
    code_cols = ("actual", "predicted")
    return counts_df.withColumns(
        {f"{col}_name": class_name(col, names) for col in code_cols}
    )


def classification_report(
    counts_df: DataFrame, names: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``<by>, label, name, precision, recall, f1, support`` from ``outcome_counts``.

    Returns one row per class, with undefined ratios set to 0, and three summary rows: the macro
    average, the support-weighted average, and the accuracy, reported in the ``f1`` column.
    """
    group_cols = list(map(column, by))
    code, support = F.col("code"), F.col("support")

    def build_row(label: Column, weight: Column, name: Column | None = None) -> Column:
        name = F.lit(None) if name is None else name
        return F.struct(
            label.alias("label"),
            name.cast("string").alias("name"),
            weight.alias("weight"),
        )

    # Each report row is a weighted mean of per-class metrics; accuracy is support-weighted recall.
    unit_weight = F.lit(1).cast("bigint")
    report_rows = F.array(
        build_row(
            code.cast("string"), unit_weight, class_name(code, names) if names else None
        ),
        build_row(F.lit(MACRO), unit_weight),
        build_row(F.lit(WEIGHTED), support),
        build_row(F.lit(ACCURACY), support),
    )

    def weighted_mean(metric: str) -> Column:
        return F.try_divide(F.sum(F.col(metric) * F.col("weight")), F.sum("weight"))

    is_accuracy = F.col("label") == ACCURACY
    return (
        _per_class_metrics(counts_df, by)
        .select("*", F.inline(report_rows))
        .groupBy(*group_cols, "label", "name")
        .agg(
            F.when(~is_accuracy, weighted_mean("precision")).alias("precision"),
            F.when(~is_accuracy, weighted_mean("recall")).alias("recall"),
            F.when(is_accuracy, weighted_mean("recall"))
            .otherwise(weighted_mean("f1"))
            .alias("f1"),
            F.sum(support).alias("support"),
        )
    )


def _per_class_metrics(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    def sum_counts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    true_positives = sum_counts(_is_correct())
    support = sum_counts(F.col("actual") == F.col("code"))
    n_predicted = sum_counts(F.col("predicted") == F.col("code"))
    return (
        counts_df.select("*", _explode_class_codes())
        .groupBy(*map(column, by), "code")
        .agg(
            divide_or_zero(true_positives, n_predicted).alias("precision"),
            divide_or_zero(true_positives, support).alias("recall"),
            divide_or_zero(2 * true_positives, n_predicted + support).alias("f1"),
            support.alias("support"),
        )
    )


def _select_outcomes(
    df: DataFrame, label: str, prediction: str, keep: Sequence[str]
) -> DataFrame:
    outcomes_df = df.select(
        *map(column, keep),
        column(label).alias("actual"),
        column(prediction).alias("predicted"),
    )
    return outcomes_df.filter(F.isnotnull("actual") & F.isnotnull("predicted"))


def _is_correct() -> Column:
    return F.col("actual") == F.col("predicted")


def _explode_class_codes() -> Column:
    """Explode each row's distinct ``actual`` and ``predicted`` classes into a ``code`` column."""
    return F.explode(F.array_distinct(F.array("actual", "predicted"))).alias("code")
