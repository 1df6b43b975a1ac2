"""Base class for streaming jobs, each with a working folder, a checkpoint and an output table."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketloom.runtime.broadcasts import releasing_broadcasts
from basketloom.runtime.workspace import is_local
from basketloom.sources.batch_folders import BatchTable
from basketloom.sources.tables import Table

# State without a watermark outgrows the heap, so use RocksDB unless the session overrides it.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that incrementally maintains the ``output`` table.

    Spark replays the last micro-batch on restart. Table writes are idempotent by batch ID, so every
    batch takes effect exactly once. Start a job on the same folder again to resume it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.output = self.open_output(f"{folder}/output")

    def open_output(self, path: str) -> Table | BatchTable:
        """Return the job's output table, configured with its key and partitioning, if any."""
        return Table(self.spark, path)

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally using its own state store."""
        (stream,) = streams
        return stream

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of transformed rows."""

    def result(self) -> DataFrame:
        """Return the job's result for all input processed so far."""
        return self.output.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process all available input and stop, or trigger ``every`` interval, e.g. "1 minute"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        defaults = dict(STATE_STORE_DEFAULTS)
        if is_local(self.spark):
            # Each shuffle partition gets its own state store, and 200 are too many for one machine.
            n_cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(n_cores)
        with _temporary_session_defaults(self.spark, defaults):
            return (
                self.transform(*streams)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(releasing_broadcasts()(self.handle))
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the session has not set.

    A query copies the session config when it starts, so the defaults can be unset afterwards.
    """
    missing_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
