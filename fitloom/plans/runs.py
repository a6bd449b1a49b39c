"""What the batch jobs share: an output folder tied to their inputs, and the empty case.

With nothing to train on, a job warns and does not fail. A result that describes the model then has
no rows, and one that predicts for the rows of another table has them all, with null predictions.
"""

import logging
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.models.examples import NoTrainingRows
from fitloom.sources.folders import OutputFolder
from fitloom.sources.small import create_local_df
from fitloom.sources.tables import table_path

_log = logging.getLogger(__name__)


def open_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job: str,
    tables: Sequence[str],
) -> OutputFolder:
    """The output folder of a job that reads ``tables``.

    Given the same ``output_dir`` again, the job finishes what an earlier run left undone,
    provided that those tables have not changed.
    """
    output = OutputFolder.open(spark, output_dir, job)
    if output_dir:
        output.bind_inputs(job, [table_path(data_dir, table) for table in tables])
    return output


def empty_without_training_rows(schema: str) -> Callable:
    """Have a query about a model answer with no rows when there is nothing to train it on."""

    def decorate(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(query)
        def guarded(spark: SparkSession, *arguments, **options) -> DataFrame:
            try:
                return query(spark, *arguments, **options)
            except NoTrainingRows as reason:
                _log.warning("%s has no result: %s", query.__name__, reason)
                return create_local_df(spark, [], schema)

        return guarded

    return decorate


def null_without_training_rows(
    predict: Callable[[DataFrame], DataFrame], rows: DataFrame, schema: str
) -> DataFrame:
    """The ``schema`` of ``predict(rows)``, with nulls for what it adds if it cannot be trained."""
    try:
        rows = predict(rows)
    except NoTrainingRows as reason:
        _log.warning("nothing is predicted: %s", reason)
    return rows.to(StructType.fromDDL(schema))
