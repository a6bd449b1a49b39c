"""Feature scalers that are fitted in one scan, applied as column expressions and saved as tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column
from fitloom.functions.numeric import finite, mean, population_deviation
from fitloom.operators.profile import summarize_columns
from fitloom.sources.small import collect_at_most, create_local_df
from fitloom.sources.tables import SCHEMAS


class Scale(NamedTuple):
    """Scaling parameters for one feature, applied as ``(value - shift) / spread``."""

    shift: float
    spread: float


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler holding the scaling parameters of each feature."""

    scales: Mapping[str, Scale]

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale each feature without clipping; missing or non-finite values become null."""
        return df.withColumns(
            {
                name: (finite(name) - shift) / spread
                for name, (shift, spread) in self.scales.items()
            }
        )

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Convert each scaled feature back to its original units."""
        return df.withColumns({name: self.restored(name, name) for name in self.scales})

    def restored(self, value: ColumnOrName, feature: str) -> Column:
        """Convert a scaled value, such as a prediction, to the original units of ``feature``."""
        shift, spread = self.scales[feature]
        return column(value) * spread + shift

    def only(self, features: Sequence[str]) -> "Scaler":
        return Scaler({name: self.scales[name] for name in features})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = ((name, *scale) for name, scale in self.scales.items())
        return create_local_df(spark, rows, SCHEMAS["saved_scalers"])

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> "Scaler":
        """Load the scaling parameters for ``features`` from a table with one row per feature."""
        filtered = table.filter(F.col("feature").isin(*features))
        rows = collect_at_most(filtered, len(features), "rows of scales")
        scales = {row.feature: Scale(row.shift, row.spread) for row in rows}
        if missing := [name for name in features if name not in scales]:
            raise ValueError(f"no scale is stored for {', '.join(missing)}")
        return cls(scales).only(features)


def fit_standard_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler using the mean and population standard deviation; constant features map to 0."""
    aggregates = {"low": F.min, "high": F.max, "mean": mean, "sd": population_deviation}
    stats = summarize_columns(df, features, **aggregates)
    return Scaler(
        {
            name: (
                Scale(s.mean, s.sd or 1.0)
                if s.low != s.high
                else _constant_scale(s.low)
            )
            for name, s in stats.items()
        }
    )


def fit_minmax_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each feature's range to [0, 1]; constant features map to 0."""
    stats = summarize_columns(df, features, low=F.min, high=F.max)
    return Scaler(
        {
            name: (
                Scale(s.low, s.high - s.low)
                if s.low != s.high
                else _constant_scale(s.low)
            )
            for name, s in stats.items()
        }
    )


def _constant_scale(value: float | None) -> Scale:
    """Return the scaling parameters for a feature that is constant or has no finite values."""
    return Scale(value or 0.0, 1.0)
