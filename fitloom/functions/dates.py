"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(column(timestamp)) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")
