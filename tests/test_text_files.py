import gzip
from unittest.mock import Mock, patch

import pytest

from basketloom import mine
from basketloom.sources import model_files, text
from basketloom.sources.folders import Location
from tests import examples
from tests.helpers import (
    assert_rows_equal,
    create_baskets_df,
    collect_itemset_counts,
    create_df,
    read_single_file,
    plan_of,
    write_text,
)


def test_lines_are_numbered_across_splits_and_files_in_filename_order(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.files.openCostInBytes", "1")
    lines = [f"line {number}" if number % 7 else "" for number in range(3_000)]
    write_text(tmp_path / "a b", lines[:10])
    write_text(tmp_path / "a!", lines[10:2_000])
    write_text(tmp_path / "a+", [])
    (tmp_path / "b").write_bytes("\r\n".join(lines[2_000:2_501]).encode())
    (tmp_path / "c.gz").write_bytes(gzip.compress("\n".join(lines[2_501:]).encode()))
    assert_rows_equal(text.read_numbered_lines(spark, str(tmp_path)), enumerate(lines))


@pytest.mark.parametrize("single_file", [False, True])
def test_lines_round_trip_unchanged(spark, tmp_path, single_file):
    rows = list(
        enumerate(["\N{BYTE ORDER MARK}x"] * 20 + ["", ' "a", NULL\t', "\x85", ""])
    )
    path = str(tmp_path / "lines")
    text.write_lines(
        create_df(spark, rows[::-1], "id long, line string"), path, ["id"], single_file
    )
    assert_rows_equal(text.read_numbered_lines(spark, path), rows)


def test_saves_and_loads_example_model(spark, tmp_path):
    model = mine(create_baskets_df(spark, examples.TRANSACTIONS), examples.SUPPORT)
    model_files.save_model(model.itemsets, model.dictionary, str(tmp_path))

    assert read_single_file(tmp_path / "freqItemset") == examples.COUNTED_LINES
    assert read_single_file(tmp_path / "FreqItems") == ["1", "2", "3", "4"]
    assert read_single_file(tmp_path / "ItemsToRank") == ["1 0", "2 1", "3 2", "4 3"]
    loaded = model_files.load_model(spark, str(tmp_path))
    assert collect_itemset_counts(loaded.itemsets) == collect_itemset_counts(
        model.itemsets
    )
    assert loaded.rejected.isEmpty()


def test_invalid_model_lines_are_rejected_with_reason(spark, tmp_path):
    # The invalid lines are synthetic test data.
    write_text(
        tmp_path / "freqItemset", ["1 2", "2 1[0]", "2 1[4]", "1 2 2[9]", "1 3[5]"]
    )
    write_text(tmp_path / "ItemsToRank", ["1 5", "2 1", "1 0", "2  7", "3 2"])
    write_text(tmp_path / "FreqItems", ["2", "1", "1", "4"])
    model = model_files.load_model(spark, str(tmp_path))

    assert_rows_equal(model.itemsets, [(["1", "2"], 4)])
    assert_rows_equal(model.dictionary, [("1", 0), ("2", 1)])
    assert_rows_equal(
        model.rejected,
        [
            ("freqItemset", 0, "1 2", "malformed"),
            ("freqItemset", 1, "2 1[0]", "malformed"),
            ("freqItemset", 3, "1 2 2[9]", "repeated_set"),
            ("freqItemset", 4, "1 3[5]", "unknown_item"),
            ("ItemsToRank", 3, "2  7", "malformed"),
            ("ItemsToRank", 4, "3 2", "not_listed"),
            ("FreqItems", 3, "4", "not_ranked"),
        ],
    )


@pytest.fixture
def with_concat(spark):
    """Access local files through Hadoop's RawLocalFileSystem, which supports concat."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    overrides = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    original_values = {name: hadoop_conf.get(name) for name in overrides}
    for name, value in overrides.items():
        hadoop_conf.set(name, value)
    yield
    for name, value in original_values.items():
        if value is None:
            hadoop_conf.unset(name)
        else:
            hadoop_conf.set(name, value)


@pytest.mark.parametrize("refused", [False, True])
@pytest.mark.parametrize("mark", ["", text.BYTE_ORDER_MARK])
def test_part_files_are_copied_only_if_concat_fails(
    spark, tmp_path, configure, with_concat, monkeypatch, mark, refused
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    if refused:
        monkeypatch.setattr(Location, "_concat", Mock(side_effect=OSError))
    lines = [f"{mark}{number}" for number in range(500)]
    unsorted_df = create_df(
        spark, sorted(enumerate(lines), key=str), "n long, line string"
    )
    original_write = Location.write_joined
    with patch.object(
        Location, "write_joined", autospec=True, side_effect=original_write
    ) as write_spy:
        text.write_lines(unsorted_df, f"{tmp_path}/out", ["n"], single_file=True)

    assert read_single_file(tmp_path / "out") == [mark + lines[0], *lines[1:]]
    assert any(call.args[2] for call in write_spy.call_args_list) == refused


def test_single_file_output_is_sorted_in_parallel(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [f"{text.BYTE_ORDER_MARK}{number}" for number in range(500)]
    unsorted_df = create_df(
        spark, sorted(enumerate(lines), key=str), "n long, line string"
    )
    with patch.object(text, "_write_joined", wraps=text._write_joined) as write_spy:
        text.write_lines(unsorted_df, f"{tmp_path}/out", ["n"], single_file=True)

    assert read_single_file(tmp_path / "out") == [
        text.BYTE_ORDER_MARK + lines[0],
        *lines[1:],
    ]
    plan = plan_of(write_spy.call_args.args[0])
    assert "rangepartitioning" in plan and "SinglePartition" not in plan
