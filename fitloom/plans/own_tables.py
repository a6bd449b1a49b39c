"""Commands that run the studies on a user-supplied CSV or Parquet table.

A path that ends in '.csv' is read as CSV. ``multiline=False`` assumes that no field contains a line
break, which skips the passes that detect record boundaries.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.names import column
from fitloom.operators.columns import encode_label, numeric_columns
from fitloom.operators.profile import column_profile, describe_columns
from fitloom.sources.csv_files import load_csv, read_csv
from fitloom.sources.folders import OutputFolder
from fitloom.sources.small import collect_at_most
from fitloom.sources.tables import SchemaError
from fitloom.studies.classification import ClassificationStudy
from fitloom.studies.finished import load_study
from fitloom.studies.profiling import profile_table
from fitloom.studies.regression import RegressionStudy
from fitloom.studies.stages import with_settings

_log = logging.getLogger(__name__)

_ROW_KEY = "_row"
_MAX_CLASSES = 100


def load(
    spark: SparkSession, path: str, output_dir: str | None = None, delimiter: str = ","
) -> DataFrame:
    """Convert CSV files to typed Parquet, quarantine malformed records and describe the columns.

    Pass ``<output_dir>/rows`` to the other commands as their input table.
    """
    output = _open(spark, path, output_dir, "load", delimiter)
    df = load_csv(output, path, delimiter=delimiter)
    if n_invalid := output.read("quarantine").count():
        _log.warning(
            "records that do not fit: %d, in %s",
            n_invalid,
            output.location("quarantine"),
        )
    return describe_columns(df)


def describe(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Return the data type, missing value count and value range of each column."""
    return describe_columns(_scan(spark, path, multiline))


def profile(
    spark: SparkSession,
    path: str,
    label: str | None = None,
    features: Sequence[str] | None = None,
    key: str | None = None,
    output_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Write correlations, histograms and a pair plot by label, and return column statistics."""
    output = _open(spark, path, output_dir, "profile", label, features, key)
    df = _load_table(output, path, multiline, needs_key=False)
    features = _resolve_features(df, features, label, key)
    profile_table(df, output, features, by=label)
    return output.write("columns", column_profile(df, features))


def classify(
    spark: SparkSession,
    path: str,
    label: str,
    features: Sequence[str] | None = None,
    key: str | None = None,
    output_dir: str | None = None,
    multiline: bool = True,
    settings: Mapping | None = None,
) -> DataFrame:
    """Train neural network, random forest and SVM classifiers and return their accuracies.

    The classes are the label's distinct values, indexed in ascending order.
    """
    output = _open(spark, path, output_dir, "classify", label, features, key)
    df = _load_table(output, path, multiline, needs_key=key is None)
    features = _resolve_features(df, features, label, key)
    labels = df.select(column(label)).filter(column(label).isNotNull()).distinct()
    classes = sorted(
        value for (value,) in collect_at_most(labels, _MAX_CLASSES, "classes")
    )
    study = ClassificationStudy(key or _ROW_KEY, features, label, len(classes))
    study = with_settings(study, settings)
    return study.run(
        encode_label(df, label, classes, label), list(map(str, classes)), output
    )


def regress(
    spark: SparkSession,
    path: str,
    label: str,
    features: Sequence[str] | None = None,
    key: str | None = None,
    output_dir: str | None = None,
    multiline: bool = True,
    settings: Mapping | None = None,
) -> DataFrame:
    """Train least-squares, neural network and boosted tree regressors and return error metrics."""
    output = _open(spark, path, output_dir, "regress", label, features, key)
    df = _load_table(output, path, multiline, needs_key=key is None)
    _validate_numeric_columns(df, [label])
    features = _resolve_features(df, features, label, key)
    study = with_settings(RegressionStudy(key or _ROW_KEY, features, label), settings)
    return study.run(df, output)


def predict(
    spark: SparkSession, path: str, study_dir: str, multiline: bool = True
) -> DataFrame:
    """Add predictions from all three models of a completed study to a table."""
    study = load_study(spark, study_dir)
    df = _scan(spark, path, multiline)
    _validate_numeric_columns(df, study.features)
    return study.transform(df)


def _open(
    spark: SparkSession, path: str, output_dir: str | None, job: str, *args
) -> OutputFolder:
    """Open the output folder and bind it to the input path and job arguments, such as the label."""
    output = OutputFolder.open(spark, output_dir, job)
    output.bind_inputs(f"{job} {args}", [path])
    return output


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def _scan(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    return (
        read_csv(spark, path, multiline=multiline)
        if _is_csv(path)
        else spark.read.parquet(path)
    )


def _load_table(
    output: OutputFolder, path: str, multiline: bool, needs_key: bool
) -> DataFrame:
    """Load the table, materializing it once in ``rows`` if it needs parsing or a surrogate key."""

    def read_input() -> DataFrame:
        df = _scan(output.spark, path, multiline)
        return (
            df.withColumn(_ROW_KEY, F.monotonically_increasing_id())
            if needs_key
            else df
        )

    return (
        output.table("rows", read_input) if _is_csv(path) or needs_key else read_input()
    )


def _resolve_features(
    df: DataFrame, features: Sequence[str] | None, label: str | None, key: str | None
) -> tuple[str, ...]:
    """Return the given features, defaulting to all numeric columns except the label and key."""
    if missing_cols := [
        name for name in (label, key) if name and name not in df.columns
    ]:
        raise SchemaError(f"the table has no column {', '.join(missing_cols)}")
    features = features or numeric_columns(df, excluding=[label, key, _ROW_KEY])
    if not features:
        raise SchemaError("the table has no numeric feature")
    _validate_numeric_columns(df, features)
    return tuple(features)


def _validate_numeric_columns(df: DataFrame, columns: Sequence[str]) -> None:
    if invalid_cols := [name for name in columns if name not in numeric_columns(df)]:
        raise SchemaError(f"the table has no numeric column {', '.join(invalid_cols)}")
