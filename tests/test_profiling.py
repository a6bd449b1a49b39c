"""Test profiling operators against NumPy and pandas on numerically challenging inputs."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fitloom.functions.binning import Bins
from fitloom.operators import profile
from fitloom.operators.correlation import MAX_WIDTH, correlations, list_correlations
from fitloom.operators.density import class_densities
from fitloom.operators.histograms import histograms, pair_bins, scatter_points
from fitloom.operators.profile import approx_percentiles, column_profile, group_means
from fitloom.operators.scaling import fit_standard_scaler
from fitloom.operators.separation import class_separation
from fitloom.plans.flowers import profile as flower_profile
from fitloom.plans.houses import estimates
from fitloom.plans.houses import profile as house_profile
from fitloom.sources.small import create_local_df
from tests.support import INF, NAN, assert_rows_equal, load_arrow_table, run_sql


def test_group_means_skip_non_finite_values_and_default_to_numeric_columns(spark):
    rows = [("a", 1.0, "x"), ("a", NAN, "x"), ("a", 3.0, "x"), ("b", INF, "x")]
    df = spark.createDataFrame(rows, "`k.1` string, `v.1` double, note string")
    assert_rows_equal(group_means(df, ["k.1"]), [("a", 3, 2.0), ("b", 1, None)])


def test_constant_column_has_exactly_zero_stddev(spark):
    df = spark.range(0, 1_000, 1, 7).selectExpr("0.1D AS `c.1`")
    profile = column_profile(df).first()
    assert (profile.n_finite, profile.mean, profile.deviation) == (1_000, 0.1, 0.0)


def test_correlations_use_pairwise_complete_rows(spark):
    rows = zip([1.0, 2.0, 3.0, None, 4.0], [1.0, NAN, 5.0, 9.0, 4.0], [0.1] * 5)
    df = spark.createDataFrame(rows, "`a.1` double, b double, c double")
    cells = {(x, y): (n, r) for x, y, n, r in correlations(df).collect()}
    assert (
        cells["a.1", "b"] == cells["b", "a.1"] == (3, pytest.approx(0.838628, abs=1e-6))
    )
    assert cells["b", "b"] == (4, 1.0)
    assert cells["b", "c"] == (4, None)
    assert cells["c", "c"] == (5, None)


@pytest.mark.parametrize("partitions", [1, 5])
def test_correlations_are_stable_with_large_offsets_and_unpaired_outliers(
    spark, partitions
):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=500)
    pdf = pd.DataFrame({"a": 1e9 + signal, "b": signal + rng.normal(size=500)})
    pdf.loc[0] = [1e18, NAN]
    expected = np.corrcoef(pdf.a[1:] - 1e9, pdf.b[1:])[0, 1]
    actual = correlations(spark.createDataFrame(pdf).coalesce(partitions))
    assert actual.where("feature_x < feature_y").first().r == pytest.approx(
        expected, rel=1e-7
    )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e100, 1e100), min_size=1, max_size=20), st.integers(1, 60))
@example([tenths / 10 for tenths in range(10, 61)], 50)
@example([1e16, 1e16 + 2, 1e16 + 4], 50)
@example([1e17], 20)
def test_every_value_falls_within_its_bin_edges(spark, values, num_bins):
    bins = Bins.covering(min(values), max(values), num_bins)
    edges = bins.edges()
    near_edges = np.concatenate(
        [np.nextafter(edges, -INF), edges, np.nextafter(edges, INF)]
    )
    samples = [x for x in [*values, *near_edges.tolist()] if bins.low <= x <= bins.high]
    binned_df = create_local_df(spark, zip(samples), "x double").select(
        "x", bins.index("x")
    )
    for value, index in binned_df.collect():
        assert index == np.searchsorted(edges[1:-1], value, side="right")


def test_histograms_widen_constant_range_and_skip_all_missing_column(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, NAN)], "`x.1` double, gaps double")
    assert_rows_equal(
        histograms(df, bins=2), [("x.1", 0, 0.5, 1.0, 0), ("x.1", 1, 1.0, 1.5, 2)]
    )


def test_pair_bins_and_scatter_points_count_pairwise_complete_rows(spark):
    rows = [
        ("a", 0.0, 0.0, None),
        ("a", -0.0, 0.0, None),
        ("b", 1.0, NAN, None),
        ("b", 1.0, 2.0, None),
    ]
    df = spark.createDataFrame(rows, "`b.y` string, `x.1` double, y double, z double")
    cells = pair_bins(df, ["x.1", "y", "z"], "b.y", bins=2)
    assert_rows_equal(cells, [("x.1", "y", "a", 0, 0, 2), ("x.1", "y", "b", 1, 1, 1)])
    assert_rows_equal(
        scatter_points(df, "x.1", "y", "b.y"), [("a", 0.0, 0.0, 2), ("b", 1.0, 2.0, 1)]
    )


def test_densities_integrate_to_class_proportion_and_skip_constant_classes(spark):
    values = np.random.default_rng(0).normal(size=300)
    pdf = pd.DataFrame(
        {"b.y": ["a"] * 100 + ["b"] * 200 + ["c"] * 100, "x.1": [*values, *[0.1] * 100]}
    )
    curves = class_densities(spark.createDataFrame(pdf), ["x.1"], "b.y").toPandas()
    by_class = curves.sort_values("point").groupby("b.y")
    areas = {name: np.trapezoid(curve.density, curve.x) for name, curve in by_class}
    assert areas == pytest.approx({"a": 0.25, "b": 0.5}, abs=1e-4)


def assert_curves_are_close(approx_df, exact_df):
    join_keys = exact_df.columns[:3]
    joined = exact_df.toPandas().merge(approx_df.toPandas(), on=join_keys, how="outer")
    peaks = joined.groupby(join_keys[:2]).density_x.transform("max")
    assert np.allclose(joined.x_x, joined.x_y)
    assert ((joined.density_y - joined.density_x).abs() <= 0.01 * peaks).all()


def test_approximate_densities_stay_accurate_when_outliers_widen_the_grid(spark):
    inliers = np.random.default_rng(0).normal(size=20_000)
    pdf = pd.DataFrame(
        {
            f"to{outlier}": [*inliers, -0.37 * outlier, outlier]
            for outlier in (5, 300, 10**4, 10**7)
        }
    )
    df = spark.createDataFrame(pdf.assign(kind=0))
    features = list(pdf)
    exact_df = class_densities(df, features, "kind")
    assert_curves_are_close(
        class_densities(df, features, "kind", exact=False), exact_df
    )


def test_approximate_species_densities(spark, medium_dir, awkward_dir):
    for data_dir in (medium_dir, awkward_dir):
        exact_df = flower_profile.species_densities(spark, data_dir)
        assert_curves_are_close(
            flower_profile.approx_species_densities(spark, data_dir), exact_df
        )


def test_class_separation_matches_brute_force_auc(spark, configured):
    rng = np.random.default_rng(0)
    a = rng.integers(0, 60, 300)
    b = rng.integers(20, 80, 200)
    pdf = pd.DataFrame({"x.1": np.append(a, b), "label": [4] * 300 + [7] * 200})
    auc = ((b[:, None] > a) + (b[:, None] == a) / 2).mean()
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            class_separation(spark.createDataFrame(pdf), ["x.1"], "label", [4, 7, 9]),
            [
                ("x.1", 4, 7, 300, 200, auc),
                ("x.1", 4, 9, 300, 0, None),
                ("x.1", 7, 9, 200, 0, None),
            ],
        )


def assert_ranks_within_tolerance(
    actual: pd.DataFrame, value_col: str, values: np.ndarray, percentiles
):
    actual = actual.sort_values("percentile")
    values = np.sort(values)
    fractions = actual.percentile / 100
    n = len(values)
    assert actual.percentile.tolist() == list(percentiles)
    assert (actual.n == n).all() and actual[value_col].isin(values).all()
    assert actual[value_col].is_monotonic_increasing
    assert (
        np.searchsorted(values, actual[value_col], "left")
        <= (fractions + 0.001) * n + 1
    ).all()
    assert (
        np.searchsorted(values, actual[value_col], "right")
        >= (fractions - 0.001) * n - 1
    ).all()


@pytest.mark.parametrize("sketches_per_merge", [7, 256])
def test_percentile_rank_error_is_bounded_across_many_sketches(
    spark, monkeypatch, sketches_per_merge
):
    monkeypatch.setattr(profile, "_SKETCHES_PER_MERGE", sketches_per_merge)
    df = spark.range(0, 600_000, 1, 60).selectExpr("pow(id, 2) AS value")
    actual = approx_percentiles(df, [], "value", range(1, 100)).toPandas()
    assert_ranks_within_tolerance(
        actual, "value", np.arange(600_000.0) ** 2, range(1, 100)
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_feature_and_error_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    houses = load_arrow_table(data_dir, "houses").to_pandas()
    feature_quantiles = house_profile.approx_feature_quantiles(
        spark, data_dir
    ).toPandas()
    assert feature_quantiles.feature.nunique() == 6
    for name, actual in feature_quantiles.groupby("feature"):
        assert_ranks_within_tolerance(
            actual, "value", houses[name][np.isfinite(houses[name])], range(1, 100)
        )

    errors = run_sql(
        f"SELECT * FROM {estimates.ESTIMATE_ERRORS_SQL}", data_dir
    ).to_pandas()
    error_quantiles = estimates.approx_error_quantiles(spark, data_dir).toPandas()
    for name, model_errors in errors.groupby("model_name"):
        actual = error_quantiles[error_quantiles.model_name == name]
        assert_ranks_within_tolerance(
            actual, "abs_error", model_errors.error.abs(), (50, 90, 95, 99)
        )


@pytest.fixture
def with_huge_value(spark):
    """Return pandas and Spark DataFrames with one ``x`` value whose square overflows a double.

    ``z`` is missing in that row.
    """
    x, y, z = np.random.default_rng(0).normal(size=(3, 200))
    x[77], z[77] = 1e200, NAN
    pdf = pd.DataFrame({"x": x, "y": y, "z": z, "kind": np.arange(200) % 2})
    return pdf, spark.createDataFrame(pdf).coalesce(3)


def test_standard_scaler_handles_extreme_value(with_huge_value):
    _, df = with_huge_value
    scaled = fit_standard_scaler(df, ["x"]).transform(df).toPandas().x
    assert (scaled.mean(), scaled.std(ddof=0)) == pytest.approx((0, 1))
    assert column_profile(df, ["x"]).first().deviation == pytest.approx(
        199**0.5 * 5e197
    )


def test_correlations_handle_extreme_value(configured, with_huge_value):
    pdf, df = with_huge_value
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = {row[:2]: row.r for row in correlations(df, ["x", "y", "z"]).collect()}
    assert actual["x", "x"] == 1
    assert (
        actual["x", "y"] == actual["y", "x"] == pytest.approx(pdf.y.corr(pdf.x / 1e200))
    )
    assert actual["x", "z"] == pytest.approx(pdf.dropna().x.corr(pdf.z))


def test_densities_handle_extreme_value_and_raise_on_overflow(with_huge_value):
    _, df = with_huge_value
    curves = class_densities(df, ["x"], "kind").toPandas()
    assert curves.groupby("kind").size().tolist() == [200, 200]
    assert np.isfinite(curves[["x", "density"]]).all(axis=None)
    with pytest.raises(OverflowError, match="curve of x for 1"):
        class_densities(df.selectExpr("x * 1.7e108 AS x", "kind"), ["x"], "kind")


def test_list_correlations_rejects_arrays_over_max_width(spark):
    arrays_df = spark.range(1).selectExpr(
        f"array_repeat(1D, {MAX_WIDTH + 1}) AS values"
    )
    with pytest.raises(Exception, match="cannot correlate 2,049 columns"):
        list_correlations(arrays_df, "values").collect()
