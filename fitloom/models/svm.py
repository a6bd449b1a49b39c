"""A one-vs-one linear support vector machine, with one hyperplane per pair of classes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax
from fitloom.functions.numeric import all_finite, linear_combination
from fitloom.sources.small import collect_at_most, create_local_df
from fitloom.sources.tables import SCHEMAS


class Hyperplane(NamedTuple):
    """Votes for ``class_b`` where ``weights . x + intercept`` is above 0, else for ``class_a``."""

    class_a: int
    class_b: int
    weights: list[float]
    intercept: float
    n_train: int | None = None
    objective: float | None = None


@dataclass(frozen=True)
class LinearSvm:
    """A one-vs-one voting classifier over ``classes``; ties go to the lowest class ID."""

    features: tuple[str, ...]
    classes: tuple[int, ...]
    planes: tuple[Hyperplane, ...]

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add ``margins``, one per hyperplane, and the prediction; null if an input is missing."""
        margins = (
            linear_combination(self.features, p.weights, p.intercept)
            for p in self.planes
        )
        votes_by_class = {class_id: [] for class_id in self.classes}
        for i, plane in enumerate(self.planes):
            vote_for_b = (F.get("margins", i) > 0).cast("int")
            votes_by_class[plane.class_a].append(1 - vote_for_b)
            votes_by_class[plane.class_b].append(vote_for_b)
        vote_counts = F.array(
            *(reduce(add, votes, F.lit(0)) for votes in votes_by_class.values())
        )
        prediction = F.get(
            F.lit(list(self.classes)), argmax("_votes").cast("int")
        ).cast("bigint")
        all_margins = F.array(*margins).cast("array<double>")
        return (
            df.withColumn("margins", F.when(all_finite(self.features), all_margins))
            .withColumn("_votes", F.when(F.isnotnull("margins"), vote_counts))
            .withColumn(out, prediction)
            .drop("_votes")
        )

    def hyperplanes(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            self.planes,
            "class_a bigint, class_b bigint, weights array<double>, intercept double, "
            "n_train bigint, objective double",
        )

    def to_table(self, spark: SparkSession, name: str, classes: int) -> DataFrame:
        """Serialize to the ``saved_units`` schema, one unit per class ID pair below ``classes``.

        A pair with a class unseen in training gets a unit that always votes against that class.
        """
        planes_by_pair = {
            (plane.class_a, plane.class_b): plane for plane in self.planes
        }
        rows = []
        for unit, (a, b) in enumerate(combinations(range(classes), 2)):
            default = Hyperplane(
                a, b, [0.0] * len(self.features), 1.0 if b in self.classes else -1.0
            )
            plane = planes_by_pair.get((a, b), default)
            rows.append((unit + 1, name, 1, unit, plane.intercept, plane.weights))
        return create_local_df(spark, rows, SCHEMAS["saved_units"])

    @classmethod
    def from_table(
        cls, units_df: DataFrame, name: str, features: Sequence[str], classes: int
    ) -> "LinearSvm":
        """Load the model ``name``, whose units map to class pairs (0, 1), (0, 2), ... in order."""
        pairs = list(combinations(range(classes), 2))
        rows = collect_at_most(
            units_df.filter(F.col("model_name") == name), len(pairs), "hyperplanes"
        )
        rows.sort(key=lambda row: row.unit)
        if [row.unit for row in rows] != list(range(len(pairs))):
            raise ValueError(
                f"{name} does not hold one unit for each of {len(pairs)} class pairs"
            )
        planes = (Hyperplane(*pairs[row.unit], row.weights, row.bias) for row in rows)
        return cls(tuple(features), tuple(range(classes)), tuple(planes))
