"""Test helpers that count the rows a block of code checkpoints, shuffles and matches."""

import re
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from basketloom.operators.containment import SetMatcher


@contextmanager
def checkpoints(spark, measure):
    """Record ``measure(computed, stored)`` for each DataFrame checkpointed within the block."""
    dataframe_cls = type(spark.range(0))
    measurements = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(computed):
        stored = original_checkpoint(computed)
        measurements.append(measure(computed, stored))
        return stored

    with patch.object(dataframe_cls, "checkpoint", checkpoint_spy):
        yield measurements


def rows_stored(_, stored):
    """Return the row count of a checkpointed DataFrame."""
    return stored.count()


def rows_shuffled(computed, _):
    """Return the row count of the largest shuffle in an executed DataFrame's query plan."""
    with redirect_stdout(StringIO()) as plan:
        computed.explain("formatted")
    row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    return max(map(float, row_counts), default=0)


@contextmanager
def baskets_counted():
    """Record the number of baskets passed to each ``SetMatcher.count`` call within the block."""
    basket_counts = []
    original_count = SetMatcher.count

    def count_spy(matcher, baskets, **weights):
        basket_counts.append(baskets.count())
        return original_count(matcher, baskets, **weights)

    with patch.object(SetMatcher, "count", count_spy):
        yield basket_counts
