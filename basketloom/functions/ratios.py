"""Exact arithmetic on counts, avoiding overflow and rounding errors in comparisons."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def wide(count: Column | str | int) -> Column:
    """Cast a count to a 38-digit decimal so that the product of two counts stays exact."""
    column = F.col(count) if isinstance(count, str) else F.lit(count)
    return column.cast("decimal(38,0)")


def as_written(ratio: float) -> Fraction:
    """Convert a decimal literal to an exact fraction: 0.6 becomes 3/5, not the nearest double."""
    return Fraction(str(ratio))


def ratio_at_least(
    numerator: Column | str, denominator: Column | str | int, ratio: float
) -> Column:
    """Check ``numerator / denominator >= ratio`` using exact arithmetic."""
    threshold = as_written(ratio)
    return (
        wide(numerator) * threshold.denominator
        >= wide(denominator) * threshold.numerator
    )
