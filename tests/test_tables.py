from datetime import date

import pytest

from basketloom.sources import tables
from basketloom.sources.batch_folders import BatchTable
from basketloom.sources.folders import Location
from basketloom.sources.tables import (
    KeyedTable,
    Table,
    id_range_partition,
    publish_parquet,
)
from tests.helpers import assert_rows_equal, folders_read, create_df, stopping_at

SCHEMA = "key long, value string"


def test_upsert_applies_latest_change_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "IDS_PER_RANGE", 3)
    table, expected = (
        KeyedTable(spark, str(tmp_path), ["key"], id_range_partition("key")),
        {},
    )
    for step in range(6):
        updates, deleted_key = {step % 4: f"v{step}", 10 + step: None}, (step + 2) % 4
        table.upsert(
            create_df(spark, updates.items(), SCHEMA),
            create_df(spark, [(deleted_key,)], "key long"),
        )
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key != deleted_key
        }
        assert_rows_equal(table.read(), expected.items())


def test_upsert_does_not_read_or_rewrite_other_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "IDS_PER_RANGE", 5)
    table = KeyedTable(spark, str(tmp_path), ["key"], id_range_partition("key"))
    for key in range(20):
        other_partitions = table.partitions()
        target_folders = other_partitions.pop(str(key // 5), [])
        with folders_read() as scanned_folders:
            table.upsert(create_df(spark, [(key, "x")], SCHEMA))
        assert scanned_folders == target_folders
        assert other_partitions.items() <= table.partitions().items()
    assert_rows_equal(table.read(), [(key, "x") for key in range(20)])


def test_replayed_batch_is_ignored(spark, tmp_path):
    append_table = BatchTable(spark, f"{tmp_path}/a")
    overwrite_table = Table(spark, f"{tmp_path}/b")
    for batch_id in (0, 1, 1, 0):
        append_table.append(create_df(spark, [(batch_id, "x")], SCHEMA), batch_id)
        overwrite_table.replace(create_df(spark, [(batch_id, "x")], SCHEMA), batch_id)
    assert_rows_equal(append_table.read(), [(0, "x"), (1, "x")])
    assert_rows_equal(overwrite_table.read(), [(1, "x")])


def test_append_grows_storage_linearly_and_is_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    df = create_df(spark, [(1, "x")], SCHEMA)
    table_sizes = []
    for batch_id in range(8):
        table.append(df, batch_id)
        table_sizes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        )
    assert table_sizes == [n * table_sizes[0] for n in range(1, 9)]

    with stopping_at(Location, "_rename"):
        table.append(df, 8)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [(1, "x", batch_id) for batch_id in range(8)]
    )
    table.append(df, 8)
    assert table.read().count() == 9


def test_failure_before_commit_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], id_range_partition("key"))
    table.upsert(create_df(spark, [(1, "old")], SCHEMA))
    snapshot_df = table.read()
    with stopping_at(Location, "publish_json"):
        table.upsert(create_df(spark, [(1, "lost"), (2, "lost")], SCHEMA))
    assert_rows_equal(table.read(), [(1, "old")])

    table.upsert(create_df(spark, [(1, "new")], SCHEMA))
    assert_rows_equal(table.read(), [(1, "new")])
    assert_rows_equal(snapshot_df, [(1, "old")])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    table = Table(spark, str(tmp_path), partition_by="day")
    schema = "day date, n int"
    table.replace(create_df(spark, [(day1, 1), (day2, 1), (day3, 1)], schema))
    table.replace_partitions(create_df(spark, [(day2, 2)], schema), [day2, day3])

    assert_rows_equal(table.read(), [(day1, 1), (day2, 2)])
    assert len(list(tmp_path.glob(f"data/*/day={day1}"))) == 1


def test_reading_nonexistent_table(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert_rows_equal(table.read_or_empty(SCHEMA), [])
    with pytest.raises(FileNotFoundError):
        table.read()


def test_publish_parquet_backs_up_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    publish_parquet(create_df(spark, [(1, "old")], SCHEMA), path)
    assert_rows_equal(
        publish_parquet(create_df(spark, [(1, "new")], SCHEMA), path), [(1, "new")]
    )
    assert list(tmp_path.glob("_out.replaced-*/part-*"))
