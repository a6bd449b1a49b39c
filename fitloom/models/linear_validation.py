"""Cross-validation, backtesting and feature ablation for least-squares models.

Each takes two scans regardless of the number of fits. The first aggregates the moments needed to
fit every model; the second scores all models at once.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.names import column
from fitloom.models.least_squares import (
    LinearModel,
    Moments,
    aggregate_moments,
    compute_table_moments,
)
from fitloom.operators.regression_metrics import compare_models, regression_errors
from fitloom.operators.split import Split
from fitloom.sources.small import collect_at_most, create_local_df

_MAX_PARTS = 100_000


def cross_validate(
    df: DataFrame, features: Sequence[str], label: str, fold: Column
) -> DataFrame:
    """Evaluate each fold with a model fitted on all other folds.

    Returns ``part, n_train, n_test`` and the error metrics for each fold.
    """
    folds_df, moments = _moments_by_part(df, features, label, fold)
    models = {
        part: reduce(
            add, (stats for other, stats in moments.items() if other != part)
        ).fit()
        for part in moments
        if len(moments) > 1
    }
    return _errors_by_part(folds_df, features, label, models)


def backtest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    period: Column,
    min_train: int = 1,
) -> DataFrame:
    """Evaluate each period with a model fitted on all earlier periods (an expanding window).

    Returns ``part, n_train, n_test`` and the error metrics for each evaluated period.
    """
    periods_df, moments = _moments_by_part(df, features, label, period)
    periods = sorted(moments)
    history = accumulate(moments[part] for part in periods)
    models = {
        part: past.fit()
        for part, past in zip(periods[1:], history)
        if past.n >= min_train
    }
    return _errors_by_part(periods_df, features, label, models)


def feature_ablation(split: Split, features: Sequence[str], label: str) -> DataFrame:
    """Compare the full model with each leave-one-feature-out model on the test set.

    Returns the ``compare_models`` metrics keyed by ``left_out``, where 'none' is the full model.
    """
    moments = compute_table_moments(split.train, features, label)
    predictions = {
        left_out: moments.fit(
            [name for name in features if name != left_out]
        ).prediction()
        for left_out in ("none", *features)
    }
    return compare_models(split.test, label, predictions).withColumnRenamed(
        "model", "left_out"
    )


def _moments_by_part(
    df: DataFrame, features: Sequence[str], label: str, part_col: Column
) -> tuple[DataFrame, dict[object, Moments]]:
    parts_df = df.withColumn("part", part_col).filter(F.isnotnull("part"))
    rows = collect_at_most(
        aggregate_moments(parts_df, features, label, ["part"]), _MAX_PARTS, "parts"
    )
    rows.sort(key=lambda row: row.part)
    return parts_df, {row.part: Moments.from_row(row, features) for row in rows}


def _errors_by_part(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    models: Mapping[object, LinearModel],
) -> DataFrame:
    coefficients_df = create_local_df(
        df.sparkSession,
        (
            (part, model.n, model.intercept, model.slopes)
            for part, model in models.items()
        ),
        f"part {df.schema['part'].dataType.simpleString()}, "
        "n_train bigint, _intercept double, _slopes array<double>",
    )
    terms = (column(name) * F.get("_slopes", i) for i, name in enumerate(features))
    scored_df = df.join(F.broadcast(coefficients_df), "part").withColumn(
        "prediction", reduce(add, terms, F.col("_intercept"))
    )
    return regression_errors(
        scored_df, label, by=["part", "n_train"]
    ).withColumnRenamed("n", "n_test")
