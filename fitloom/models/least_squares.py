"""Ordinary least squares from moments.

One aggregation reduces any number of rows to their count, means and covariances. Moments of
disjoint row sets can be merged, so the same aggregation works for groups, folds, months and
streams. If features are collinear, the minimum-norm solution for the slopes is used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.names import column
from fitloom.functions.numeric import all_finite, linear_combination
from fitloom.models.examples import NoTrainingRows
from fitloom.sources.small import collect_at_most, create_local_df

INTERCEPT = "intercept"
TERMS_SCHEMA = "term string, coefficient double, n bigint"

_MOMENT_COLUMNS = ("n", "sums", "lows", "highs", "covariances")

# Eigenvalues of the correlation matrix below this are treated as exact collinearity.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """The linear model ``intercept + slopes . features``, fitted on ``n`` rows."""

    features: tuple[str, ...]
    slopes: tuple[float, ...]
    intercept: float
    n: int

    def prediction(self) -> Column:
        """Return the prediction column, null unless all features are finite."""
        value = linear_combination(self.features, self.slopes, self.intercept)
        return F.when(all_finite(self.features), value)

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return df.withColumn(output_col, self.prediction())

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return ``feature, coefficient, rank``, sorted by signed slope descending, then name."""
        sorted_terms = sorted(
            zip(self.features, self.slopes), key=lambda term: (-term[1], term[0])
        )
        rows = ((*term, rank) for rank, term in enumerate(sorted_terms, start=1))
        return create_local_df(
            spark, rows, "feature string, coefficient double, rank int"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = [(INTERCEPT, self.intercept), *zip(self.features, self.slopes)]
        return create_local_df(spark, ((*term, self.n) for term in terms), TERMS_SCHEMA)

    @classmethod
    def from_table(cls, terms: DataFrame, features: Sequence[str]) -> "LinearModel":
        rows = collect_at_most(terms, len(features) + 1, "terms")
        values = {row.term: row.coefficient for row in rows}
        if set(values) != {INTERCEPT, *features}:
            raise ValueError(
                f"the stored terms {sorted(values)} do not match {list(features)}"
            )
        return cls(
            tuple(features),
            tuple(map(values.get, features)),
            values[INTERCEPT],
            rows[0].n,
        )


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, means and scatter matrix of the features and label, with the label last."""

    features: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_row(cls, row: Row, features: Sequence[str]) -> "Moments":
        """Build moments from a row returned by ``aggregate_moments``."""
        if not row.n:
            raise NoTrainingRows()
        (mean,), (scatter,) = _unpack_moments(
            *(np.array([row[name]]) for name in _MOMENT_COLUMNS)
        )
        return cls(tuple(features), row.n, mean, scatter)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(self.features, n, self.mean + delta * (other.n / n), scatter)

    def fit(self, features: Sequence[str] | None = None) -> LinearModel:
        """Fit a least-squares model on all features, or on the given subset."""
        features = tuple(features or self.features)
        indices = [*map(self.features.index, features), -1]
        mean = self.mean[indices]
        scatter = self.scatter[np.ix_(indices, indices)]
        if not np.isfinite(scatter).all():
            raise OverflowError("the squares of some values are too large for a double")
        (slopes,), (intercept,), _ = _solve(mean[None], scatter[None])
        return LinearModel(features, tuple(slopes.tolist()), float(intercept), self.n)


def aggregate_moments(
    df: DataFrame, features: Sequence[str], label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row of moments per group, using rows whose features and label are all finite.

    ``df`` may be a streaming DataFrame. Min and max are included because they are the only reliable
    way to detect a constant column.
    """
    values = [column(name).cast("double") for name in (*features, label)]
    covariances = (
        F.var_pop(a) if a is b else F.covar_pop(a, b)
        for a, b in combinations_with_replacement(values, 2)
    )
    return (
        df.filter(all_finite([*features, label]))
        .groupBy(*map(column, group_cols))
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.sum, values)).alias("sums"),
            F.array(*map(F.min, values)).alias("lows"),
            F.array(*map(F.max, values)).alias("highs"),
            F.array(*covariances).alias("covariances"),
        )
    )


def compute_table_moments(
    df: DataFrame, features: Sequence[str], label: str
) -> Moments:
    return Moments.from_row(aggregate_moments(df, features, label).first(), features)


def fit_linear_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit with an intercept and no penalty, in one scan. Rows with a missing value are skipped."""
    return compute_table_moments(df, features, label).fit()


def fit_per_group(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    group_cols: Sequence[str],
    min_rows: int = 1,
) -> DataFrame:
    """Fit a separate model for each group with at least ``min_rows`` valid rows.

    Returns ``<group_cols>, n, intercept, slopes, r2``. A group's rows are never collected: tasks
    pre-aggregate them, and the small systems are solved in batches on the executors, so this scales
    to many groups of any size. A group whose squared values overflow gets NaN without affecting
    the others.
    """
    solve_udf = F.arrow_udf(
        _solve_groups, "intercept double, slopes array<double>, r2 double"
    )
    moments = aggregate_moments(df, features, label, group_cols).filter(
        F.col("n") >= min_rows
    )
    return moments.withColumn("fit", solve_udf(*_MOMENT_COLUMNS)).select(
        *map(column, group_cols), "n", "fit.*"
    )


def _solve_groups(*columns: pa.Array) -> pa.Array:
    n, *list_cols = columns
    matrices = (values.flatten().to_numpy().reshape(len(n), -1) for values in list_cols)
    mean, scatter = _unpack_moments(n.to_numpy(), *matrices)
    overflowed = ~np.isfinite(scatter).all(axis=(1, 2))
    scatter[overflowed] = 0.0
    slopes, intercept, r2 = _solve(mean, scatter)
    slopes[overflowed] = intercept[overflowed] = r2[overflowed] = np.nan
    fields = [pa.array(intercept), pa.array(list(slopes)), pa.array(r2)]
    return pa.StructArray.from_arrays(fields, ["intercept", "slopes", "r2"])


def _unpack_moments(
    n: np.ndarray,
    sums: np.ndarray,
    mins: np.ndarray,
    maxs: np.ndarray,
    covariances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return batched means and scatter matrices, with exact values for constant columns."""
    varies = mins < maxs
    row_idx, col_idx = np.triu_indices(sums.shape[1])
    scatter = np.zeros((*sums.shape, sums.shape[1]))
    upper = np.where(
        varies[:, row_idx] & varies[:, col_idx], covariances * n[:, None], 0.0
    )
    scatter[:, row_idx, col_idx] = scatter[:, col_idx, row_idx] = upper
    return np.where(varies, sums / n[:, None], mins), scatter


def _solve(
    mean: np.ndarray, scatter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute slopes, intercepts and in-sample R-squared for a batch of moments.

    The system is solved on the correlation matrix, so features on very different scales are not
    mistaken for collinear. The null space is then projected out in the original feature units,
    which gives the minimum-norm slopes.
    """
    xx = scatter[:, :-1, :-1]
    xy = scatter[:, :-1, -1:]
    yy = scatter[:, -1, -1]
    norms = np.sqrt(np.diagonal(xx, axis1=1, axis2=2))[:, :, None]
    varies = norms > 0
    norms = np.where(varies, norms, 1.0)
    # Treat a constant feature as uncorrelated with the other features and the label.
    correlations = xx / norms / norms.mT + ~varies * np.eye(xx.shape[1])
    eigvals, eigvecs = np.linalg.eigh(correlations)
    is_nonzero = eigvals[:, :, None] > _RANK_TOLERANCE
    eigen_coefs = (
        eigvecs.mT @ (xy / norms) / np.where(is_nonzero, eigvals[:, :, None], np.inf)
    )
    slopes = eigvecs @ eigen_coefs / norms
    # Noise in a null-space vector would leak the slopes of unrelated features into collinear ones.
    null_basis = (
        np.where(~is_nonzero.mT & (np.abs(eigvecs) > _RANK_TOLERANCE), eigvecs, 0)
        / norms
    )
    slopes = np.where(
        varies, slopes - null_basis @ (np.linalg.pinv(null_basis) @ slopes), 0.0
    )

    explained = (slopes.mT @ xy)[:, 0, 0]
    r2 = np.minimum(np.divide(explained, yy, out=np.ones_like(yy), where=yy > 0), 1.0)
    slopes = slopes[:, :, 0]
    return slopes, mean[:, -1] - (slopes * mean[:, :-1]).sum(axis=1), r2
