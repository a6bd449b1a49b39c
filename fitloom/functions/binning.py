"""Equal-width binning with counts that exactly match the reported bin edges."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column


@dataclass(frozen=True)
class Bins:
    """``count`` half-open bins from ``low`` to ``high``; the last one includes ``high``."""

    low: float
    high: float
    count: int

    @classmethod
    def covering(cls, minimum: float, maximum: float, count: int) -> "Bins":
        """Create bins over a column's range, padding a zero-width range by 0.5 on each side."""
        if count < 1:
            raise ValueError(f"need at least one bin, got {count}")
        margin = 0.5 if minimum == maximum else 0.0
        return cls(minimum - margin, maximum + margin, count)

    @property
    def width(self) -> float:
        return (self.high - self.low) / self.count

    def edges(self) -> list[float]:
        """Return the lower edge of each bin, followed by the upper edge of the last bin."""
        return [index * self.width + self.low for index in range(self.count)] + [
            self.high
        ]

    def index(self, value: ColumnOrName) -> Column:
        """Return the bin index of an in-range value, or null for null input.

        Division alone, as in ``width_bucket``, can assign values on an edge to the wrong bin, and
        measurements with one decimal place often fall on edges. Division is therefore only used
        to find the nearest edge, and a comparison with that edge determines the bin.
        """
        number = column(value)
        if self._edges_are_distinct():
            edge_index = F.rint((number - self.low) / self.width)
            index = edge_index - (number < edge_index * self.width + self.low).cast(
                "int"
            )
        else:
            inner_edges = F.lit(self.edges()[1:-1]).cast("array<double>")
            index = F.size(F.filter(inner_edges, lambda edge: edge <= number))
        return F.when(
            number.isNotNull(), F.least(index, F.lit(self.count - 1)).cast("int")
        )

    def _edges_are_distinct(self) -> bool:
        """Return False if the range is too narrow or too wide for double-precision arithmetic."""
        return 16 * math.ulp(max(abs(self.low), abs(self.high))) < self.width < math.inf
