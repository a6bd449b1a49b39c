"""Regression metrics computed in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column
from fitloom.functions.numeric import all_finite, varies


def regression_errors(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``<by>, n, mae, mse, rmse, bias, r2`` over rows with a finite label and prediction.

    ``bias`` is the mean of prediction minus label. If the label is constant, ``r2`` is 1 for
    a perfect fit and 0 otherwise.
    """
    actual = column(label).cast("double")
    error = column(prediction) - actual
    mse = F.avg(error * error)
    r2 = F.when(varies(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
    return (
        df.filter(all_finite([label, prediction]))
        .groupBy(*map(column, by))
        .agg(
            F.count("*").alias("n"),
            F.avg(F.abs(error)).alias("mae"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.avg(error).alias("bias"),
            r2.otherwise((mse == 0).cast("double")).alias("r2"),
        )
    )


def compare_models(
    df: DataFrame, label: str, predictions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return ``model``, its ``regression_errors`` and ``rank`` for models scored on the same rows.

    ``predictions`` maps each model name to its prediction column. Rank 1 has the lowest ``mae``;
    ties go to the model listed first.
    """
    model_names = list(predictions)
    values = F.array(*(column(value).cast("double") for value in predictions.values()))
    unpivoted = df.select(
        column(label), F.posexplode(values).alias("_listed", "_prediction")
    )
    errors = regression_errors(unpivoted, label, "_prediction", by=["_listed"])
    metric_cols = errors.drop("_listed").columns
    # There is only one row per model, so they can be ranked by sorting a single collected array.
    entry = F.struct("mae", "_listed", *(name for name in metric_cols if name != "mae"))
    ranked = errors.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return ranked.select(F.posexplode("entries").alias("place", "entry")).select(
        F.get(F.lit(model_names), "entry._listed").alias("model"),
        *(F.col(f"entry.{name}") for name in metric_cols),
        (F.col("place") + 1).alias("rank"),
    )
