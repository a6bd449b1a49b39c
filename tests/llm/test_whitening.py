"""Tests for whitening, using a NumPy SVD of the full matrix as the reference."""

import math

import numpy as np
import pytest

from fitloom.llm import row_blocks, whitening
from fitloom.llm.queries import whitened_embeddings
from fitloom.llm.whitening import fit_whitening
from tests.llm.support import table
from tests.support import INF, NAN, assert_rows_equal, load_arrow_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_whitening(
    points: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all whitened points and the explained variance ratio of each component."""
    distinct = np.unique(points, axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:n_components]]
    )
    projection = axes.T * math.sqrt(len(distinct)) / singular_values[:n_components]
    return (points - distinct.mean(axis=0)) @ projection, singular_values[
        :n_components
    ] ** 2 / sum(singular_values**2)


def test_handles_edge_case_rows_across_blocks_tasks_and_slabs(spark, monkeypatch):
    monkeypatch.setattr(row_blocks, "BLOCK_VALUES", 6 * 16)
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_TASK", 3)
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_SLAB", 17)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e6
    points = np.vstack([points, np.tile(points[0], (150, 1))])
    ids = [*range(448), 0, None]
    invalid_vectors = [None, [], [1.0] * 5, [1.0] * 50_000]
    invalid_vectors += [[1.0] * 5 + [value] for value in (None, NAN, INF, -INF, 1e200)]
    df = table(
        spark,
        [*zip(ids, points.tolist()), *((-1, vector) for vector in invalid_vectors)],
        VECTORS_SCHEMA,
    )

    model = fit_whitening(df, components=4)
    expected, variance_ratios = reference_whitening(points, 4)
    assert model.n == 300 and model.identity_error < 1e-9
    assert model.explained == pytest.approx(variance_ratios)
    actual_df = model.transform(df, keep=["vec_id", "row", "a.b"])
    expected = [
        (vec_id, "other", "other", vector)
        for vec_id, vector in zip(ids, expected.tolist())
    ]
    assert_rows_equal(actual_df, expected, tiny=1e-7)


def test_matrix_product_and_scatter_matrix_are_distributed_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(row_blocks, "BLOCK_VALUES", 2)
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_TASK", 4)
    df = spark.range(0, 64, numPartitions=1).selectExpr("array(id, 1) AS vector")
    sc = spark.sparkContext
    with row_blocks.centred_blocks(df, np.zeros(2)) as blocks:
        assert max(blocks.times(np.eye(2)).table.rdd.glom().map(len).collect()) == 4
        sc.setLocalProperty("spark.jobGroup.id", "scatter")
        assert blocks.scatter().tolist() == [[85_344, 2_016], [2_016, 64]]
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("scatter"))
    assert 16 in {
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    }


def test_handles_equal_variances_and_zero_variance_dimension(spark):
    rows = [
        (n, [x, y, 7.0]) for n, (x, y) in enumerate([(1, 0), (-1, 0), (0, 1), (0, -1)])
    ]
    df = table(spark, rows, VECTORS_SCHEMA)
    model = fit_whitening(df)
    whitened = np.array([row.whitened for row in model.transform(df).collect()])
    assert whitened.T @ whitened / 4 == pytest.approx(np.eye(2))
    assert model.transform(table(spark, [], VECTORS_SCHEMA)).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_too_few_distinct_vectors_yield_no_components(spark, tmp_path, rows):
    df = table(spark, rows, VECTORS_SCHEMA)
    assert_rows_equal(
        fit_whitening(df).transform(df),
        [(vec_id, []) for vec_id, vector in rows if vector],
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_rejects_too_many_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="at most 2 dimensions"):
        fit_whitening(table(spark, [(1, [1.0, 2.0, 3.0])], VECTORS_SCHEMA))


def test_int64_overflow_does_not_fail_query(spark, tmp_path):
    rows = [(1, [0.0]), (2, [1e15]), (3, [1e30]), (4, [-1e30]), (5, [NAN])]
    table(spark, rows, VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(1, 1, 2, None, -1.0, 1.0, 0.0), (2, 1, 2, None, 1.0, 1.0, 0.0)]
    assert_rows_equal(whitened_embeddings(spark, str(tmp_path)), expected)


def test_whitened_embeddings_match_reference_on_full_table(spark, small_dir):
    rows = load_arrow_table(small_dir, "embeddings").to_pylist()
    points = np.array(
        [[math.floor(64 * c) + 10**6 for c in row["embedding"]] for row in rows]
    )
    distinct, (whitened, variance_ratios) = np.unique(
        points, axis=0
    ), reference_whitening(points, 16)
    deviations = (
        ((len(distinct) * points - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    expected = [
        (
            row["vec_id"],
            k + 1,
            len(distinct),
            deviation,
            vector[k],
            variance_ratios[k],
            0.0,
        )
        for row, deviation, vector in zip(rows, deviations, whitened)
        for k in range(16)
    ]
    assert_rows_equal(whitened_embeddings(spark, small_dir), expected, tiny=1e-8)
