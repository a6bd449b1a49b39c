"""Retraining all five saved models and publishing them as tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.concurrency import run_concurrently
from fitloom.operators.scaling import Scaler
from fitloom.operators.split import Split
from fitloom.plans.flowers import saved_models as flower_models
from fitloom.plans.flowers.data import NUM_CLASSES, read_flowers
from fitloom.plans.flowers.data import STUDY as FLOWER_STUDY
from fitloom.plans.houses import saved_models as price_models
from fitloom.plans.houses.data import STUDY as PRICE_STUDY
from fitloom.plans.houses.data import read_houses
from fitloom.plans.runs import empty_without_training_rows, open_run
from fitloom.sources.folders import OutputFolder
from fitloom.studies.stages import stored_split


@empty_without_training_rows(
    "table_name string, feature string, shift double, spread double, unit_id bigint, "
    "model_name string, layer int, unit int, bias double, weights array<double>, node_id bigint, "
    "tree int, node int, threshold double, left_node int, right_node int, leaf_value double, "
    "class_shares array<double>"
)
def export_trained_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both networks, the forest, the SVM and the boosted trees, and publish them as tables.

    Writes ``saved_scalers.parquet``, ``saved_units.parquet`` and ``saved_trees.parquet``. Their
    schemas and model names match those input tables, so the scoring jobs can read them directly.
    The forest's leaves also include ``class_shares``.

    Returns their union, tagged by ``table_name``. A rerun reuses the models in ``trained``.
    """
    output = open_run(
        spark, data_dir, output_dir, "export_trained_models", ["flowers", "houses"]
    )
    splits = run_concurrently(
        spark,
        lambda: FLOWER_STUDY.split(read_flowers(spark, data_dir)),
        lambda: PRICE_STUDY.split(read_houses(spark, data_dir)),
    )
    with stored_split(splits[0]) as flowers, stored_split(splits[1]) as sales:
        tables = _build_model_tables(output.child("trained"), flowers, sales)
    published_dfs = (
        output.write(f"{name}.parquet", df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), published_dfs
    )


def _build_model_tables(
    output: OutputFolder, flowers: Split, sales: Split
) -> dict[str, DataFrame]:
    spark = output.spark
    flower_scaler, flowers = FLOWER_STUDY.scale(flowers)
    price_scaler, sales = PRICE_STUDY.scale(sales)

    def train_flower_network(name: str) -> DataFrame:
        return FLOWER_STUDY.train_network(flowers).network.to_table(spark, name)

    def train_price_network(name: str) -> DataFrame:
        return PRICE_STUDY.train_network(sales).network.to_table(spark, name)

    def train_svm(name: str) -> DataFrame:
        return FLOWER_STUDY.train_svm(flowers.train).to_table(spark, name, NUM_CLASSES)

    def train_forest(name: str) -> DataFrame:
        return FLOWER_STUDY.train_forest(flowers.train).ensemble.to_table(spark, name)

    def train_booster(name: str) -> DataFrame:
        return PRICE_STUDY.train_booster(sales).to_table(spark, name)

    trainers = {
        flower_models.NETWORK: train_flower_network,
        price_models.NETWORK: train_price_network,
        flower_models.SVM: train_svm,
        flower_models.FOREST: train_forest,
        price_models.BOOSTER: train_booster,
    }
    tasks = (
        partial(output.table, name, partial(fit, name))
        for name, fit in trainers.items()
    )
    *unit_dfs, forest_df, booster_df = run_concurrently(spark, *tasks)
    return {
        "saved_scalers": Scaler(
            {**flower_scaler.scales, **price_scaler.scales}
        ).to_table(spark),
        "saved_units": _union_model_tables(unit_dfs, "unit_id"),
        "saved_trees": _union_model_tables([forest_df, booster_df], "node_id"),
    }


def _union_model_tables(model_dfs: list[DataFrame], id_col: str) -> DataFrame:
    """Union the model tables, interleaving their row IDs to keep them unique."""
    reindexed_dfs = (
        df.withColumn(id_col, F.col(id_col) * len(model_dfs) - i)
        for i, df in enumerate(model_dfs)
    )
    return reduce(lambda acc, df: acc.unionByName(df), reindexed_dfs)
