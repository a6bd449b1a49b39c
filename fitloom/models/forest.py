"""A random forest classifier on named columns, fitted by MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED
from fitloom.functions.numeric import varies
from fitloom.models.examples import DistinctRows, distinct_rows
from fitloom.models.trees import TreeEnsemble
from fitloom.sources.shared import scratch_folder
from fitloom.sources.small import create_local_df

# MLlib seeds sampling per partition, so the partition count depends on row count, not the cluster.
_MIN_PARTITIONS, _PARTITION_ROWS = 8, 1 << 16
# Duplicates of a row are shuffled in chunks of this size and only exploded after the shuffle.
_COPIES_PER_CHUNK = 256


@dataclass(frozen=True)
class RandomForestConfig:
    """Random forest hyperparameters.

    Depth is limited because unpruned trees grow with the training data, and the model must fit on
    every executor.
    """

    trees: int = 100
    max_depth: int = 8
    max_bins: int = 64
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Forest:
    """A fitted forest and its feature importances (``shares``).

    Predicts the class with the highest mean probability across trees.
    """

    ensemble: TreeEnsemble
    shares: tuple[float, ...]

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return self.ensemble.transform(df, output_col)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's normalised impurity decrease, averaged over trees that split."""
        rows = zip(self.ensemble.features, self.shares)
        return create_local_df(spark, rows, "feature string, importance double")


def fit_random_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    settings: RandomForestConfig = RandomForestConfig(),
) -> Forest:
    """Fit trees on bootstrap samples, using Gini impurity and sqrt(n_features) features per split.

    Each row is sampled independently. The result does not depend on row order or partitioning.
    """
    with distinct_rows(df, features, label, classes) as table:
        inputs = _non_constant_inputs(table)
        estimator = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            impurity="gini",
            # MLlib's built-in 'sqrt' strategy rounds up rather than down.
            featureSubsetStrategy=str(math.isqrt(len(features))),
            seed=settings.seed,
        )
        model = estimator.fit(_build_mllib_examples(table, inputs, classes))
    used_features = [
        name for name, input_col in zip(features, table.inputs) if input_col in inputs
    ]
    importances = dict(zip(used_features, model.featureImportances.toArray().tolist()))
    with scratch_folder(df.sparkSession) as model_path:
        model.save(model_path)
        nodes = _read_saved_nodes(df.sparkSession, model_path, used_features)
        ensemble = TreeEnsemble.from_table(nodes, "forest", features, classes)
    return Forest(ensemble, tuple(importances.get(name, 0.0) for name in features))


def _non_constant_inputs(table: DistinctRows) -> list[str]:
    """Return the non-constant input columns, or all inputs if every one is constant.

    MLlib stops splitting a node if it samples only constant features.
    """
    is_varying = table.rows.agg(*map(varies, table.inputs)).first()
    return list(compress(table.inputs, is_varying)) or table.inputs


def _build_mllib_examples(
    table: DistinctRows, inputs: list[str], classes: int
) -> DataFrame:
    """Return ``features, label`` rows with duplicates restored, partitioned and sorted by value."""
    n_rows = sum(table.class_sizes.values())
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_rows / _PARTITION_ROWS))
    # Hash as floats: run-to-run rounding noise in scaled features must not affect partitioning.
    partition_keys = (F.col(name).cast("float") for name in inputs)
    chunk_offsets = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(F.col("copies") - F.col("first"), F.lit(_COPIES_PER_CHUNK))
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    return (
        table.rows.withColumn("first", F.explode(chunk_offsets))
        .repartition(n_partitions, *partition_keys, "first")
        # Sorting also speeds up each pass, as adjacent rows take similar paths through the trees.
        .sortWithinPartitions("label", *inputs, "first")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(
            array_to_vector(F.array(*inputs)).alias("features"),
            F.col("label").alias("label", metadata=label_metadata),
        )
    )


def _read_saved_nodes(
    spark: SparkSession, model_path: str, features: Sequence[str]
) -> DataFrame:
    """Read the nodes of a saved model, which MLlib does not otherwise expose to Python.

    As a ``TreeEnsemble`` they are stored like other trees, and score several times faster.
    """
    total_weight = F.aggregate("impurityStats", F.lit(0.0), lambda acc, x: acc + x)
    probabilities = F.transform(
        "impurityStats", lambda x: F.zeroifnull(F.try_divide(x, total_weight))
    )
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    return nodes.select(
        F.lit("forest").alias("model_name"),
        F.col("treeID").alias("tree"),
        F.col("id").alias("node"),
        F.get(F.lit(list(features)), "split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.col("leftChild").alias("left_node"),
        F.col("rightChild").alias("right_node"),
        F.when(F.col("leftChild") < 0, F.col("prediction")).alias("leaf_value"),
        probabilities.alias("class_shares"),
    )
