"""Read and write headerless UTF-8 text files in which line order is significant."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.baskets import tokenize_baskets
from basketloom.runtime.numbering import add_row_numbers_from_runs
from basketloom.runtime.workspace import new_scratch_path
from basketloom.sources.folders import Location

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Spark pads part file numbers to five digits, so only this many files sort correctly by name.
_MAX_FILES = 100_000
# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROWS_PER_TASK = 1 << 33


def find_text_input(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a text input, falling back to its ``.gz`` file. Fails if neither exists."""
    plain_file, gzip_file = (
        Location(spark, folder) / file for file in (name, f"{name}.gz")
    )
    input_file = (
        gzip_file if gzip_file.exists() and not plain_file.exists() else plain_file
    )
    input_file.require_present()
    return input_file.path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a ``line`` column, including blank lines."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``line_no`` and ``line``, numbering from 0 across files in name order."""
    encoded_path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.url_decode(encoded_path).alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
    )
    return add_row_numbers_from_runs(lines, ["_file", "_split"], "line_no").select(
        "line_no", "line"
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a transaction file as one ``items`` array per line. Transactions have no ID."""
    return tokenize_baskets(read_lines(spark, path))


def read_user_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read a user file as ``line_no`` and ``items``. The line number serves as the user ID."""
    return tokenize_baskets(read_numbered_lines(spark, path))


def write_lines(
    lines: DataFrame,
    path: str,
    order: Sequence[Column | str],
    single_file: bool = False,
) -> None:
    """Write the ``line`` column to a new directory, globally sorted across files in name order.

    Lines are always range-partitioned, sorted and written in parallel, with adaptive execution
    sizing the partitions by bytes. If ``single_file`` is set, the part files are then concatenated,
    natively if the file system supports it and by a sequential copy otherwise.
    """
    spark = lines.sparkSession
    repartition_args = [*order]
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > _MAX_FILES:
        repartition_args.insert(0, _MAX_FILES)
    sorted_df = lines.repartitionByRange(*repartition_args).sortWithinPartitions(*order)
    write_fn = _write_joined if single_file else _write_parts
    Location(spark, path).publish_folder(
        lambda staging_path: write_fn(sorted_df, staging_path)
    )


def _write_parts(parts: DataFrame, path: str) -> None:
    # Readers strip a file's leading byte order mark (BOM), so add one if the data starts with a BOM.
    is_first_line = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    bom_prefix = F.when(
        is_first_line & F.col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    parts.select(F.concat_ws("", bom_prefix, "line")).write.text(path)


def _write_joined(parts: DataFrame, path: str) -> None:
    spark = parts.sparkSession
    bom = BYTE_ORDER_MARK.encode()
    scratch_dir = Location(spark, new_scratch_path(spark, "lines"))
    parts.select("line").write.text(scratch_dir.path, compression="none")
    part_files = [
        file for name in scratch_dir.names() if (file := scratch_dir / name).size()
    ]
    bom_prefix = (
        bom if part_files and part_files[0].first_bytes(len(bom)) == bom else b""
    )
    (Location(spark, path) / "part-00000.txt").join_parts(bom_prefix, part_files)


def content_digest(lines: DataFrame) -> str:
    """Return an order-independent checksum that changes when a row is added, removed or edited."""
    hash_sum = F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)"))
    n_rows, checksum = lines.agg(F.count("*"), hash_sum).first()
    return f"{n_rows}:{checksum or 0}"
