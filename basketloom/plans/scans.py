"""Ingest point-of-sale (POS) scans and export them as transactions for the file job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.sets import join_items
from basketloom.runtime.joins import lookup_join
from basketloom.runtime.workspace import materialize
from basketloom.sources.batch_folders import BatchTable
from basketloom.sources.inputs import SCHEMAS, read_validated_parquet
from basketloom.sources.text import write_lines

ACCEPTED = "accepted"

_SCAN_BUCKET_BITS = 16


class ScanIngest:
    """Routes raw scans to a ``clean`` table, partitioned by scan date, or to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        clean_schema = f"{SCHEMAS['basket_scans']}, scan_day date"
        self.clean = BatchTable(
            spark, f"{folder}/clean", clean_schema, partition_by="scan_day"
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def load(self, scans_path: str, catalog: DataFrame) -> DataFrame:
        """Deduplicate, validate and append scans. Reloading the same input is idempotent.

        Returns ``n_scans`` and ``n_deliveries`` for this input per ``upload_day`` and ``status``.
        """
        raw_scans = read_validated_parquet(
            self._spark, scans_path, SCHEMAS["basket_scans"]
        )
        scans = materialize(
            _with_status(raw_scans.groupBy(*raw_scans.columns).count(), catalog)
        )
        scan_day = F.col("scanned_at").cast("date").alias("scan_day")
        is_valid = F.col("status") == ACCEPTED
        valid_scans = scans.filter(is_valid).select(*raw_scans.columns, scan_day)
        invalid_scans = scans.filter(~is_valid).select(*raw_scans.columns, "status")
        self.clean.append_new(valid_scans, "scan_id")
        self.quarantine.append_new(invalid_scans, "scan_id")
        return scans.groupBy(
            F.col("uploaded_at").cast("date").alias("upload_day"), "status"
        ).agg(F.count("*").alias("n_scans"), F.sum("count").alias("n_deliveries"))


def _with_status(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    lookup = catalog.select("item", F.lit(True).alias("listed"))
    status = (
        F.when(F.col("basket_id").isNull(), "no_basket")
        .when(F.col("item").isNull(), "no_item")
        .when(F.col("scanned_at").isNull(), "no_time")
        .when(F.col("listed").isNull(), "unlisted_item")
        .otherwise(ACCEPTED)
    )
    return (
        lookup_join(scans, lookup, ["item"], "left")
        .withColumn("status", status)
        .drop("listed")
    )


def export_transactions(scans: DataFrame, path: str) -> None:
    """Write one line per basket, sorted by basket ID, with deduplicated scans in scan order.

    Aggregation runs in two stages to handle skew. Grouping by bounded scan ID ranges first spreads
    a very large basket across tasks, so the final stage only concatenates the partial lines.
    """
    partial_lines = (
        scans.dropna(subset=["basket_id", "item"])
        .groupBy(
            "basket_id", F.shiftright("scan_id", _SCAN_BUCKET_BITS).alias("stretch")
        )
        .agg(_joined("scan_id", "item").alias("piece"))
    )
    lines = partial_lines.groupBy("basket_id").agg(
        _joined("stretch", "piece").alias("line")
    )
    write_lines(materialize(lines), path, ["basket_id"])


def _joined(order_column: str, text_column: str) -> Column:
    return join_items(
        F.sort_array(F.collect_set(F.struct(order_column, text_column)))[text_column]
    )
