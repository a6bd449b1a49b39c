"""Count aggregations for histograms, scatter plots and pair plots."""

from collections.abc import Mapping, Sequence
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.binning import Bins
from fitloom.functions.names import column
from fitloom.functions.numeric import all_finite, finite
from fitloom.operators.columns import numeric_columns
from fitloom.operators.profile import summarize_columns
from fitloom.sources.small import create_local_df


def histograms(
    df: DataFrame, features: Sequence[str] | None = None, bins: int = 50
) -> DataFrame:
    """Compute a histogram over each feature's range as ``feature, bin, lo, hi, n``.

    Empty bins are included. Features with no finite values are omitted.
    """
    features = features or numeric_columns(df)
    bin_specs = _fit_bins(df, features, bins)
    counts_df = (
        _apply_bins(df, features, bin_specs)
        .unpivot([], list(map(column, features)), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(F.count("*").alias("n"))
    )
    edges = (
        (name, index, low, high)
        for name, bin_spec in bin_specs.items()
        for index, (low, high) in enumerate(pairwise(bin_spec.edges()))
    )
    bins_df = create_local_df(
        df.sparkSession, edges, "feature string, bin int, lo double, hi double"
    )
    return bins_df.join(counts_df, ["feature", "bin"], "left").fillna(0, "n")


def pair_bins(
    df: DataFrame, features: Sequence[str], by: str, bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram per feature pair as ``feature_x, feature_y, <by>, x_bin, y_bin, n``.

    Empty bins are omitted. A row counts towards every pair for which both its values are finite.
    """
    pair_structs = [
        F.struct(
            F.lit(x).alias("feature_x"),
            F.lit(y).alias("feature_y"),
            column(x).alias("x_bin"),
            column(y).alias("y_bin"),
        )
        for x, y in combinations(features, 2)
    ]
    return (
        _apply_bins(df, features, _fit_bins(df, features, bins))
        .select(column(by), F.inline(F.array(*pair_structs)))
        .dropna(subset=["x_bin", "y_bin"])
        .groupBy("feature_x", "feature_y", column(by), "x_bin", "y_bin")
        .agg(F.count("*").alias("n"))
    )


def scatter_points(df: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Return the distinct finite points of each class, with their row count ``n``."""
    grouped = df.filter(all_finite([x, y])).groupBy(column(by), column(x), column(y))
    return grouped.agg(F.count("*").alias("n"))


def _fit_bins(df: DataFrame, features: Sequence[str], bins: int) -> dict[str, Bins]:
    ranges = summarize_columns(df, features, low=F.min, high=F.max)
    return {
        name: Bins.covering(low, high, bins)
        for name, (low, high) in ranges.items()
        if low is not None
    }


def _apply_bins(
    df: DataFrame, features: Sequence[str], bin_specs: Mapping[str, Bins]
) -> DataFrame:
    """Replace each feature value with its bin index."""
    null_bin = F.lit(None).cast("int")
    return df.withColumns(
        {
            name: bin_specs[name].index(finite(name)) if name in bin_specs else null_bin
            for name in features
        }
    )
