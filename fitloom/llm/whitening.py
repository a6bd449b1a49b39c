"""PCA whitening for embeddings: principal components scaled to unit variance.

The centred rows are packed into a distributed block matrix X. The scatter matrix ``X.T @ X`` is
eigendecomposed on the driver, and a second block matrix multiplication projects the rows. Only
matrices sized by the embedding dimension are collected from the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fitloom.functions.names import column
from fitloom.llm.row_blocks import centred_blocks, unpack_blocks
from fitloom.llm.storage import scratch_tables, materialize
from fitloom.operators.columns import flatten_struct

MAX_DIMENSIONS = 4_096

# Larger values could overflow the sum of squares.
_MAX_ABS_VALUE = 1e140
# Variances below this fraction of the largest variance are within its rounding error.
_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on ``n`` distinct vectors.

    ``sums`` holds per-dimension sums, exact for integer vectors. ``axes`` holds the components as
    unit columns in descending order of ``variances``, and ``total_variance`` covers all directions.
    ``identity_error`` is the maximum absolute difference between the covariance of the whitened
    vectors and the identity matrix, measured on the projected rows.
    """

    n: int
    sums: tuple
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def transform(
        self,
        embeddings: DataFrame,
        vector_col: str = "embedding",
        keep: Sequence[str] = ("vec_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns and a ``whitened`` array with one value per component.

        Invalid vectors are dropped as in ``fit_whitening``. Duplicate rows and nulls in the
        ``keep`` columns are preserved. If the model has no components, the arrays are empty.
        """
        passthrough = F.struct(*(column(name).alias(name) for name in keep)).alias(
            "row"
        )
        rows = embeddings.select(column(vector_col).alias("vector"), passthrough)
        rows = rows.filter(_is_valid_vector() & (F.size("vector") == len(self.sums)))
        if not len(self.variances) or rows.isEmpty():
            return flatten_struct(
                rows, "row", {"whitened": F.array().cast("array<double>")}
            )
        with centred_blocks(rows, _mean(self.sums, self.n)) as blocks:
            projected_df = blocks.times(self.axes / np.sqrt(self.variances)).table
            joined_df = blocks.table.drop("block").join(
                projected_df.hint("merge"), "number"
            )
            return materialize(
                flatten_struct(
                    unpack_blocks(joined_df.drop("number")),
                    "row",
                    {"whitened": F.col("vector")},
                )
            )


def fit_whitening(
    embeddings: DataFrame, components: int | None = None, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit up to ``components`` principal components on the deduplicated vectors.

    A vector is dropped if it is null or empty, if an element is null, non-finite or above 1e140 in
    magnitude, or if its length is not the most common one (ties go to the longest). Zero-variance
    directions cannot be scaled and are skipped, so fewer than two vectors yield no components.
    The largest-magnitude entry of each axis is positive. Axes with equal variances are not unique.
    Raises ``ValueError`` above ``MAX_DIMENSIONS`` dimensions. Other columns are ignored.
    """
    valid_df = embeddings.select(column(vector_col).alias("vector")).filter(
        _is_valid_vector()
    )
    with scratch_tables(embeddings.sparkSession) as store:
        distinct_df = store(valid_df.distinct())
        length_counts_df = distinct_df.groupBy(F.size("vector").alias("length")).count()
        n, n_dims = length_counts_df.agg(F.max(F.struct("count", "length"))).first()[
            0
        ] or (0, 0)
        if not n:
            return WhiteningModel(0, (), np.empty((0, 0)), np.empty(0))
        if n_dims > MAX_DIMENSIONS:
            raise ValueError(
                f"expected at most {MAX_DIMENSIONS:,} dimensions, found {n_dims:,}"
            )
        rows = distinct_df.filter(F.size("vector") == n_dims)
        sums = _sums(rows)
        with centred_blocks(rows, _mean(sums, n)) as blocks:
            covariance = blocks.scatter() / n
            variances, axes = _principal_axes(covariance, components)
            identity_error = 0.0
            if len(variances):
                whitened_covariance = (
                    blocks.times(axes / np.sqrt(variances)).scatter() / n
                )
                identity_error = float(
                    np.abs(whitened_covariance - np.eye(len(variances))).max()
                )
    return WhiteningModel(
        n, sums, axes, variances, float(covariance.trace()), identity_error
    )


def _is_valid_vector() -> Column:
    def is_valid_element(element: Column) -> Column:
        return F.coalesce(F.abs(element.cast("double")) <= _MAX_ABS_VALUE, F.lit(False))

    return (F.size("vector") > 0) & F.forall("vector", is_valid_element)


def _sums(rows: DataFrame) -> tuple:
    is_integral = isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
    element = F.col("col").cast("decimal(38)" if is_integral else "double")
    sums = (
        rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum(element)).collect()
    )
    return tuple(int(total) if is_integral else total for _, total in sorted(sums))


def _mean(sums: tuple, n: int) -> np.ndarray:
    return np.array([total / n for total in sums])


def _principal_axes(
    covariance: np.ndarray, count: int | None
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > _VARIANCE_TOLERANCE * variances[-1])[::-1][
        :count
    ]
    variances = variances[top_indices]
    axes = axes[:, top_indices]
    return variances, axes * np.sign(
        axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))]
    )
