"""Decoding of class indices to class names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column


def class_name(class_index: ColumnOrName, names: Sequence[str]) -> Column:
    """Return ``names[class_index]``, or null if the index is null, negative or out of range."""
    return F.get(F.lit(list(names)), column(class_index).try_cast("int"))
