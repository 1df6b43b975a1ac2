"""Broadcast variables that are unpersisted at the end of a batch or iteration."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

_BROADCASTS_TO_RELEASE: ContextVar[list[Broadcast] | None] = ContextVar(
    "to_release", default=None
)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value. The caller is responsible for checking its size."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if (pending := _BROADCASTS_TO_RELEASE.get()) is not None:
        pending.append(broadcast_var)
    return broadcast_var


@contextmanager
def releasing_broadcasts() -> Iterator[None]:
    """On exit, unpersist the block's ``share`` broadcasts. Spark resends them if used again."""
    pending: list[Broadcast] = []
    token = _BROADCASTS_TO_RELEASE.set(pending)
    try:
        yield
    finally:
        _BROADCASTS_TO_RELEASE.reset(token)
        for broadcast_var in pending:
            broadcast_var.unpersist()
