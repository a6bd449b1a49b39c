"""Dense ReLU networks: parameters, serialization and inference on DataFrames."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax
from fitloom.functions.names import ColumnOrName
from fitloom.models.scoring import predict_column
from fitloom.sources.small import collect_at_most, create_local_df
from fitloom.sources.tables import SCHEMAS

_MAX_UNITS = 10_000


@dataclass(frozen=True, eq=False)
class Network:
    """A dense network: a regressor if the output layer has one unit, else a softmax classifier.

    ``parameters`` is a flat array ordered by layer and unit, with each unit's weights followed
    by its bias.
    """

    features: tuple[str, ...]
    widths: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def initial(
        cls, features: Sequence[str], widths: Sequence[int], seed: int
    ) -> "Network":
        """Create a network with zero biases and uniform weights (Glorot and Bengio, 2010)."""
        rng = np.random.default_rng(seed)
        layers = []
        for n_inputs, n_units in pairwise((len(features), *widths)):
            limit = math.sqrt(6 / (n_inputs + n_units))
            weights = rng.uniform(-limit, limit, (n_units, n_inputs))
            layers.append(np.column_stack([weights, np.zeros(n_units)]).ravel())
        return cls(tuple(features), tuple(widths), np.concatenate(layers))

    @property
    def is_classifier(self) -> bool:
        return self.widths[-1] > 1

    def layers(
        self, parameters: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of each layer's weight matrix and bias column vector.

        ``parameters`` may be any array whose last axis matches the network's parameter layout,
        such as a gradient or a stack of replicas.
        """
        parameters = self.parameters if parameters is None else parameters
        views, start = [], 0
        for n_inputs, n_units in pairwise((len(self.features), *self.widths)):
            end = start + n_units * (n_inputs + 1)
            layer = parameters[..., start:end].reshape(
                *parameters.shape[:-1], n_units, n_inputs + 1
            )
            views.append((layer[..., :-1], layer[..., -1:]))
            start = end
        return views

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add the prediction, and a classifier's ``probabilities``; null if an input is missing."""
        outputs = self.outputs(self.features)
        if not self.is_classifier:
            return df.withColumn(out, F.get(outputs, 0))
        return df.withColumn("probabilities", outputs).withColumn(
            out, argmax("probabilities")
        )

    def outputs(self, inputs: Sequence[ColumnOrName]) -> Column:
        """Return an array column of class probabilities, or of the single regression output."""
        return predict_column(self._predict, inputs)

    def _predict(self, values: np.ndarray) -> np.ndarray:
        # Accumulate term by term: matmul rounding depends on a row's position in its batch.
        for layer_idx, (weights, biases) in enumerate(self.layers()):
            inputs = np.maximum(values, 0) if layer_idx else values
            values = np.repeat(biases, inputs.shape[1], axis=1)
            for weight, value in zip(weights.T, inputs):
                values += weight[:, None] * value
        return softmax(values) if self.is_classifier else values

    def to_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Serialize the network to the ``saved_units`` schema, with one row per unit."""
        rows = (
            (name, layer_idx, unit, float(biases[unit, 0]), weights[unit].tolist())
            for layer_idx, (weights, biases) in enumerate(self.layers(), start=1)
            for unit in range(len(weights))
        )
        rows_with_id = ((row_id, *row) for row_id, row in enumerate(rows, start=1))
        return create_local_df(spark, rows_with_id, SCHEMAS["saved_units"])

    @classmethod
    def from_table(
        cls, units_df: DataFrame, name: str, features: Sequence[str]
    ) -> "Network":
        """Load the model ``name`` from a DataFrame with the ``saved_units`` schema."""
        rows = collect_at_most(
            units_df.filter(F.col("model_name") == name), _MAX_UNITS, "units"
        )
        if not rows:
            raise ValueError(f"no units are stored for {name}")
        rows.sort(key=lambda row: (row.layer, row.unit))
        widths = [len(features)]
        for layer_idx, layer_rows in groupby(rows, key=lambda row: row.layer):
            input_sizes = [len(row.weights) for row in layer_rows]
            if set(input_sizes) != {widths[-1]}:
                raise ValueError(
                    f"layer {layer_idx} of {name} does not take {widths[-1]} inputs"
                )
            widths.append(len(input_sizes))
        parameters = np.concatenate([[*row.weights, row.bias] for row in rows])
        return cls(tuple(features), tuple(widths[1:]), parameters)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits of shape ``(..., n_classes, n_rows)`` to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=-2, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-2, keepdims=True)
