"""Applying a finished study to other tables, from its folder alone."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.labels import class_name
from fitloom.functions.names import column
from fitloom.models.least_squares import LinearModel
from fitloom.models.network import Network
from fitloom.models.scoring import Model
from fitloom.models.svm import LinearSvm
from fitloom.models.trees import TreeEnsemble
from fitloom.operators.columns import flatten_struct
from fitloom.operators.scaling import Scaler
from fitloom.sources.folders import OutputFolder
from fitloom.studies.classification import ClassificationStudy
from fitloom.studies.stages import load_settings, require_finished


@dataclass(frozen=True)
class Classifiers:
    """The network, the forest and the SVM of a classification study."""

    features: tuple[str, ...]
    class_names: Sequence[str]
    scaler: Scaler
    models: Mapping[str, Model]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``network_name``, ``forest_name`` and ``svm_name``; null if a feature is missing."""
        scored = self.scaler.transform(_inputs(df, self.features))
        for name, model in self.models.items():
            scored = model.transform(scored, name)
        names = {
            f"{name}_name": class_name(name, self.class_names) for name in self.models
        }
        return flatten_struct(scored, "_own", names)


@dataclass(frozen=True)
class Regressors:
    """The linear model of a regression study, and its models of scaled values."""

    features: tuple[str, ...]
    label: str
    scaler: Scaler
    linear: LinearModel
    models: Mapping[str, Model]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``linear_prediction``, ``network_prediction`` and ``boosted_prediction``.

        They are in the label's own units, and null if a feature is missing.
        """
        scored = self.linear.transform(_inputs(df, self.features), "linear")
        scored = self.scaler.only(self.features).transform(scored)
        values = {"linear_prediction": F.col("linear")}
        for name, model in self.models.items():
            scored = model.transform(scored, name)
            values[f"{name}_prediction"] = self.scaler.restored(name, self.label)
        return flatten_struct(scored, "_own", values)


def load_study(spark: SparkSession, path: str) -> Classifiers | Regressors:
    """The models that a study has stored in ``path``. An unfinished study is refused."""
    folder = OutputFolder(spark, path.rstrip("/"))
    settings = load_settings(folder)
    classifies = settings["kind"] == ClassificationStudy.__name__
    require_finished(folder, "summary" if classifies else "comparison")
    features = tuple(settings["study"]["features"])
    label = settings["study"]["label"]
    scaled = features if classifies else (*features, label)
    scaler = Scaler.from_table(folder.read("scaler"), scaled)
    models = {
        "network": Network.from_table(folder.read("network/units"), "network", features)
    }

    def trees(name: str, classes: int | None = None) -> TreeEnsemble:
        nodes = folder.read(f"{name}/trees")
        return TreeEnsemble.from_table(nodes, name, features, classes, strict=True)

    if classifies:
        classes = settings["study"]["classes"]
        models["forest"] = trees("forest", classes)
        models["svm"] = LinearSvm.from_table(
            folder.read("svm/units"), "svm", features, classes
        )
        return Classifiers(features, settings["class_names"], scaler, models)
    linear = LinearModel.from_table(folder.read("linear/model"), features)
    return Regressors(
        features, label, scaler, linear, models | {"boosted": trees("boosted")}
    )


def _inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The features to work on, and the table's own columns set aside in ``_own``."""
    return df.select(F.struct("*").alias("_own"), *map(column, features))
