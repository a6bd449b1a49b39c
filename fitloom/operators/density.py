"""Per-class Gaussian kernel density estimation (KDE) for the diagonal of a pair plot."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.names import column, quote_identifier
from fitloom.functions.numeric import finite, population_deviation
from fitloom.operators.columns import unpivot_features
from fitloom.sources.small import collect_at_most, create_local_df

_MAX_CURVES = 100_000
_MIN_DENSITY = 1e-12

# Distances in bandwidths: how far a curve extends beyond the data, and where the kernel
# underflows to exactly 0, so grid points farther from a value can be skipped.
_MARGIN = 3
_KERNEL_RADIUS = 39

# Binning values to 1/32 of a bandwidth keeps a kernel's relative error under 1% out to eight
# bandwidths, so the error bound holds even if no grid point falls near the curve's peak.
_CELLS_PER_BANDWIDTH = 32


def class_densities(
    df: DataFrame,
    features: Sequence[str],
    by: str,
    points: int = 200,
    exact: bool = True,
) -> DataFrame:
    """Estimate a density curve per feature and class as ``feature, <by>, point, x, density``.

    Each curve is weighted by its class's proportion of the values. The bandwidth follows Scott's
    rule. A class with fewer than two distinct values has no curve.

    Duplicate values are aggregated before kernels are evaluated. With ``exact=False``, nearby
    values are also binned, which keeps the shuffle small even for continuous data, with an error
    below 1% of the curve's maximum.
    """
    if points < 2:
        raise ValueError(f"a curve needs at least two points, got {points}")
    labelled_df = df.filter(column(by).isNotNull())
    curves_df = _fit_curves(labelled_df, features, by, points)
    value = F.col("value")
    bandwidth = F.col("bandwidth")

    values_df = unpivot_features(labelled_df, features, keep=[by]).join(
        F.broadcast(curves_df), ["feature", by]
    )
    if exact:
        counts_df = values_df.groupBy("curve", "value").agg(F.count("*").alias("n"))
    else:
        bin_index = F.rint((value - F.col("start")) / bandwidth * _CELLS_PER_BANDWIDTH)
        counts_df = values_df.groupBy("curve", bin_index.alias("cell")).agg(
            F.avg(value).alias("value"), F.count("*").alias("n")
        )

    x = F.col("start") + F.col("point") * F.col("step")
    distance = (x - value) / bandwidth
    kernel_sums_df = (
        counts_df.join(F.broadcast(curves_df), "curve")
        .withColumn("point", F.explode(_points_in_kernel_support(points)))
        .groupBy("curve", "point")
        .agg(F.sum(F.col("n") * F.exp(distance * distance * -0.5)).alias("height"))
    )
    density = F.col("height") / F.col("norm")
    return (
        curves_df.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
        )
        .join(kernel_sums_df, ["curve", "point"], "left")
        .select(
            "feature",
            column(by),
            "point",
            x.alias("x"),
            F.when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )
    )


def _fit_curves(
    df: DataFrame, features: Sequence[str], by: str, points: int
) -> DataFrame:
    """Compute the ID, grid, bandwidth and normalising constant of up to ``_MAX_CURVES`` curves."""

    def summarize(feature: str) -> Column:
        value = finite(feature)
        stats = F.count(value), population_deviation(value), F.min(value), F.max(value)
        return F.struct(F.lit(feature), *stats)

    class_stats_df = df.groupBy(column(by)).agg(
        F.array(*map(summarize, features)).alias("_summaries")
    )
    curve_stats_df = class_stats_df.select(column(by), F.inline("_summaries"))
    curve_stats = collect_at_most(curve_stats_df, _MAX_CURVES, "density curves")
    totals = Counter()
    for _, feature, n, *_ in curve_stats:
        totals[feature] += n

    curves = []
    for label, feature, n, stddev, low, high in curve_stats:
        if low != high:
            bandwidth = stddev * math.sqrt(n / (n - 1)) * n**-0.2
            start = low - _MARGIN * bandwidth
            end = high + _MARGIN * bandwidth
            step = (end - start) / (points - 1)
            if not (bandwidth > 0 and math.isfinite(step)):
                raise OverflowError(
                    f"the curve of {feature} for {label} does not fit doubles"
                )
            norm = totals[feature] * bandwidth * math.sqrt(2 * math.pi)
            curves.append((len(curves), feature, label, start, step, bandwidth, norm))
    return create_local_df(
        df.sparkSession,
        curves,
        f"curve int, feature string, {quote_identifier(by)} {df.schema[by].dataType.simpleString()}, "
        "start double, step double, bandwidth double, norm double",
    )


def _points_in_kernel_support(points: int) -> Column:
    """Return the indices of the grid points where a value's kernel can be non-zero."""
    position = (F.col("value") - F.col("start")) / F.col("step")
    radius = F.col("bandwidth") * _KERNEL_RADIUS / F.col("step")
    first = F.greatest(F.floor(position - radius), F.lit(0))
    last = F.least(F.ceil(position + radius), F.lit(points - 1))
    return F.sequence(first.cast("int"), last.cast("int"))
