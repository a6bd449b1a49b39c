"""Pearson correlations for all feature pairs, using pairwise-complete observations.

Matrix products reduce each partition to one row of moments per pair, which Spark then merges. The
table is scanned once, with no self-join or shuffle of the input rows, and each pair costs a few
multiplications. ``pyspark.ml.stat.Correlation`` cannot exclude missing values pairwise.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.names import column
from fitloom.functions.numeric import HUGE, HUGE_UNIT
from fitloom.operators.columns import numeric_columns
from fitloom.sources.small import create_local_df

_PARTIAL_SCHEMA = (
    "position_x int, position_y int, n bigint, unit_x double, unit_y double, "
    "mean_x double, mean_y double, scatter_x double, scatter_y double, scatter_xy double"
)

# If centring reduces a sum of squares below this fraction, cancellation has lost too many digits.
_CANCELLATION_THRESHOLD = 1e-4

# Each task holds several matrices in memory, with up to this many rows and columns.
MAX_WIDTH = 2_048


def correlations(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Compute the full correlation matrix as ``feature_x, feature_y, n_pairs, r``.

    ``r`` is null unless both features have non-zero variance.
    """
    features = features or numeric_columns(df)
    upper_df = _upper_triangle(
        df.select(F.array(*(column(name).cast("double") for name in features)))
    )
    cells = (
        (x, y, min(i, j), max(i, j))
        for i, x in enumerate(features)
        for j, y in enumerate(features)
    )
    pairs_df = create_local_df(
        df.sparkSession,
        cells,
        "feature_x string, feature_y string, position_x int, position_y int",
    )
    matrix_df = pairs_df.join(upper_df, ["position_x", "position_y"], "left").fillna(
        0, "n_pairs"
    )
    return matrix_df.select("feature_x", "feature_y", "n_pairs", "r")


def list_correlations(df: DataFrame, source: str) -> DataFrame:
    """Correlate the positions of an array column as ``position_x < position_y, n_pairs, r``.

    The longest array sets the number of positions; shorter arrays are padded with missing values.
    Arrays longer than ``MAX_WIDTH`` raise an error.
    """
    return _upper_triangle(df.select(column(source))).filter("position_x < position_y")


def _upper_triangle(arrays_df: DataFrame) -> DataFrame:
    pair_keys = ["position_x", "position_y"]
    n = F.col("n")
    pair_window = Window.partitionBy(*pair_keys)

    # Partitions may use different scale factors, so rescale them all to the largest.
    x, y = (
        F.col(unit) / F.max(unit).over(pair_window) for unit in ("unit_x", "unit_y")
    )
    rescaled_cols = {
        "mean_x": F.col("mean_x") * x,
        "mean_y": F.col("mean_y") * y,
        "scatter_x": F.col("scatter_x") * x * x,
        "scatter_y": F.col("scatter_y") * y * y,
        "scatter_xy": F.col("scatter_xy") * x * y,
    }

    def mean_offset(axis: str) -> Column:
        mean = F.col(f"mean_{axis}")
        return mean - F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def merge_scatter(name: str, a: str, b: str) -> Column:
        return F.sum(F.col(name) + n * F.col(f"offset_{a}") * F.col(f"offset_{b}"))

    def has_variance(axis: str) -> Column:
        return (F.max(f"scatter_{axis}") > 0) | (
            F.min(f"mean_{axis}") < F.max(f"mean_{axis}")
        )

    denominator = F.sqrt(merge_scatter("scatter_x", "x", "x")) * F.sqrt(
        merge_scatter("scatter_y", "y", "y")
    )
    r = F.try_divide(merge_scatter("scatter_xy", "x", "y"), denominator)
    needs_clamp = (F.abs(r) > 1) | (F.col("position_x") == F.col("position_y"))
    r = F.when(needs_clamp, F.signum(r)).otherwise(r)
    return (
        arrays_df.toDF("values")
        .mapInArrow(_partition_moments, _PARTIAL_SCHEMA)
        .withColumns(rescaled_cols)
        .withColumns({"offset_x": mean_offset("x"), "offset_y": mean_offset("y")})
        .groupBy(*pair_keys)
        .agg(
            F.sum(n).alias("n_pairs"),
            F.when(has_variance("x") & has_variance("y"), r).alias("r"),
        )
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    per_batch = (
        _compute_moments(_to_dense_matrix(batch.column(0)))
        for batch in batches
        if batch.num_rows
    )
    # Entries that overflow are detected and recomputed from scaled-down values.
    with np.errstate(over="ignore", invalid="ignore"):
        n, mean, scatter, comoment, is_scaled = reduce(
            _merge_moments, per_batch, np.zeros((5, 0, 0))
        )
    x, y = np.triu_indices(len(n))
    is_empty = n[x, y] == 0
    yield pa.record_batch(
        {
            "position_x": x.astype(np.int32),
            "position_y": y.astype(np.int32),
            "n": n[x, y].astype(np.int64),
            "unit_x": HUGE_UNIT ** is_scaled[x, y],
            "unit_y": HUGE_UNIT ** is_scaled[y, x],
            "mean_x": pa.array(mean[x, y], mask=is_empty),
            "mean_y": pa.array(mean[y, x], mask=is_empty),
            "scatter_x": scatter[x, y],
            "scatter_y": scatter[y, x],
            "scatter_xy": comoment[x, y],
        }
    )


def _to_dense_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert the lists to matrix rows, filling missing elements with NaN."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    if lengths.max() > MAX_WIDTH:
        raise ValueError(
            f"cannot correlate {lengths.max():,} columns, only up to {MAX_WIDTH:,}"
        )
    matrix = np.full((len(lists), lengths.max()), np.nan)
    mask = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[mask] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _compute_moments(values: np.ndarray) -> np.ndarray:
    """Compute pairwise moments as a stack of five matrices.

    Over the rows where columns i and j are both finite, entry (i, j) holds the row count, the mean
    of i, the centred sum of squares of i, the co-moment of i and j, and whether i was scaled down
    by ``HUGE_UNIT``.

    Each column is shifted by its first finite value, so a constant column gives exact zeros.
    """
    present = np.isfinite(values)
    shift = values[present.argmax(axis=0), np.arange(values.shape[1])]
    shifted = np.subtract(values, shift, out=np.zeros_like(values), where=present)
    mask = present.astype(float)
    n = mask.T @ mask
    sums = shifted.T @ mask
    sum_sq = (shifted * shifted).T @ mask
    shifted_mean = sums / np.maximum(n, 1)
    mean = np.where(n > 0, shift[:, None] + shifted_mean, 0.0)
    scatter = sum_sq - sums * shifted_mean
    comoment = shifted.T @ shifted - sums * shifted_mean.T
    is_scaled = (present & (np.abs(values) > HUGE)).T.astype(float) @ mask > 0
    is_stable = (
        (scatter >= _CANCELLATION_THRESHOLD * sum_sq) & np.isfinite(sum_sq) & ~is_scaled
    )

    for i, j in np.argwhere(np.triu(~(is_stable & is_stable.T))):
        cells = [i, j], [j, i]
        pairs = (
            values[:, [i, j]][present[:, i] & present[:, j]]
            / HUGE_UNIT ** is_scaled[cells]
        )
        pairs = pairs if len(pairs) else np.zeros((1, 2))
        shifted_pairs = pairs - pairs[0]
        centred = shifted_pairs - shifted_pairs.mean(axis=0)
        products = centred.T @ centred
        mean[cells] = pairs[0] + shifted_pairs.mean(axis=0)
        scatter[cells], comoment[cells] = products.diagonal(), products[0, 1]
    return np.stack([n, mean, scatter, comoment, is_scaled])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two ``_compute_moments`` results (Chan, Golub and LeVeque, 1979)."""
    narrow, wide = sorted((left, right), key=lambda moments: moments.size)
    padding = wide.shape[1] - narrow.shape[1]
    narrow = np.pad(narrow, [(0, 0), (0, padding), (0, padding)])
    is_scaled = np.maximum(narrow[4], wide[4])
    narrow = _rescale_moments(narrow, is_scaled)
    wide = _rescale_moments(wide, is_scaled)
    n, _, scatter, comoment = narrow + wide
    weight = wide[0] / np.maximum(n, 1)
    delta = wide[1] - narrow[1]
    weighted_delta = narrow[0] * weight * delta
    mean = narrow[1] + weight * delta
    return np.stack(
        [
            n,
            mean,
            scatter + weighted_delta * delta,
            comoment + weighted_delta * delta.T,
            is_scaled,
        ]
    )


def _rescale_moments(moments: np.ndarray, is_scaled: np.ndarray) -> np.ndarray:
    n, mean, scatter, comoment, was_scaled = moments
    factor = np.where(is_scaled > was_scaled, 1 / HUGE_UNIT, 1.0)
    return np.stack(
        [n, mean * factor, scatter * factor * factor, comoment * factor * factor.T]
    )
