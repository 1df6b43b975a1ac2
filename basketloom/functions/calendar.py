"""Date truncation helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")
