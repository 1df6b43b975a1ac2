"""File-based ingestion for streaming jobs, and backfills from stored tables."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from basketloom.plans.batches import split_by_arrival
from basketloom.sources.inputs import SCHEMAS, read_table
from basketloom.streaming.job import StreamJob

# The column that defines the arrival order of each table's rows.
ARRIVAL_ORDER = {
    "transaction_lines": "txn_id",
    "user_lines": "user_id",
    "basket_scans": "uploaded_at",
    "basket_checkouts": "paid_at",
}
# Parquet splits only at row group boundaries. Small row groups let all cores read a batch in
# parallel even if it has only a few files.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def read_input_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def ingest_batches(job: StreamJob, **batches: DataFrame | None) -> None:
    """Append batches, keyed by table name, to the job's inbox and run it until it has caught up."""
    streams = []
    for table_name, batch_df in batches.items():
        inbox_dir = f"{job.folder}/inbox/{table_name}"
        if batch_df is not None:
            batch_df.write.mode("append").option(
                "parquet.block.size", _ROW_GROUP_BYTES
            ).parquet(inbox_dir)
        streams.append(read_input_stream(job.spark, inbox_dir, table_name))
    job.start(*streams).awaitTermination()


def split_into_batches(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[DataFrame]:
    """Read a stored table and split it into batches in arrival order."""
    return split_by_arrival(
        read_table(spark, data_dir, table_name), ARRIVAL_ORDER[table_name]
    )


def backfill(job: StreamJob, data_dir: str, *table_names: str) -> DataFrame:
    """Replay stored tables through a job batch by batch, and return its result.

    The job stops after each batch and resumes from its checkpoint, as a scheduled job would.
    """
    for batches in zip_longest(
        *(split_into_batches(job.spark, data_dir, name) for name in table_names)
    ):
        ingest_batches(job, **dict(zip(table_names, batches)))
    return job.result()
