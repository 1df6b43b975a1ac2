"""Split a stored table into batches in arrival order for backfills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_arrival(
    df: DataFrame, arrival_col: str, n_batches: int = 3
) -> list[DataFrame]:
    """Split rows into roughly equal batches by ID or timestamp. Nulls go in the first batch."""
    position = _cast_to_double(df, arrival_col)
    probabilities = [batch / n_batches for batch in range(1, n_batches)]
    boundaries = df.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    batches, remaining = [], df
    for boundary in boundaries:
        batches.append(remaining.filter(position.isNull() | (position <= boundary)))
        remaining = df.filter(position > boundary)
    return [*batches, remaining]


def _cast_to_double(df: DataFrame, column: str) -> Column:
    is_timestamp = dict(df.dtypes)[column].startswith("timestamp")
    return (F.col(column).cast("timestamp") if is_timestamp else F.col(column)).cast(
        "double"
    )
