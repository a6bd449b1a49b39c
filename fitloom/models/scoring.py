"""Applying a model to Arrow batches.

Networks and tree ensembles are scored here rather than as column expressions: written out, they
make generated methods too large for the JVM to compile, and run several times slower.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column


class Model(Protocol):
    """Anything fitted that adds its prediction to a table as the column ``out``."""

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame: ...


def predict_column(
    predict: Callable[[np.ndarray], np.ndarray], inputs: Sequence[ColumnOrName]
) -> Column:
    """The list of a model's outputs for each row; null unless all its inputs are finite.

    ``predict`` turns a matrix of inputs by rows into a matrix of outputs by rows.
    """

    def score(*columns: pa.Array) -> pa.Array:
        values = np.stack([array.to_numpy(zero_copy_only=False) for array in columns])
        complete = np.isfinite(values).all(axis=0)
        outputs = predict(values.compress(complete, axis=1))
        ends = np.cumsum(complete) * len(outputs)
        offsets = pa.array(np.append(0, ends), pa.int32())
        flat = pa.array(outputs.T.ravel(), pa.float64())
        return pa.ListArray.from_arrays(offsets, flat, mask=pa.array(~complete))

    # Marked like this, it is not run a second time for a filter on its result.
    once = F.arrow_udf(score, "array<double>").asNondeterministic()
    return once(*(column(value).cast("double") for value in inputs))
