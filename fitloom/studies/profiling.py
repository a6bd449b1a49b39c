"""Summary tables for exploratory data analysis plots."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from fitloom.concurrency import run_concurrently
from fitloom.functions.names import column
from fitloom.operators.correlation import correlations
from fitloom.operators.density import class_densities
from fitloom.operators.histograms import histograms, pair_bins
from fitloom.operators.profile import group_means
from fitloom.sources.folders import OutputFolder


def profile_table(
    df: DataFrame,
    output: OutputFolder,
    features: Sequence[str],
    by: str | None = None,
    paired: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Write feature ``correlations`` and ``histograms``, and return the saved tables by name.

    Given a class column ``by``, also write per-class ``means``, and the pair plot tables
    ``densities`` and ``pair_counts`` for the ``paired`` features (all features by default).
    """
    builders = {
        "correlations": partial(correlations, df, features),
        "histograms": partial(histograms, df, features),
    }
    if by is not None:
        labelled = df.filter(column(by).isNotNull())
        paired = paired or features
        builders["means"] = partial(
            group_means, labelled, [by], features, count="n_rows"
        )
        builders["densities"] = partial(class_densities, labelled, paired, by)
        if len(paired) > 1:
            builders["pair_counts"] = partial(pair_bins, labelled, paired, by)
    tasks = (partial(output.table, name, build) for name, build in builders.items())
    return dict(zip(builders, run_concurrently(output.spark, *tasks)))
