"""Tests for the saved-model repair and model promotion jobs."""

import gzip

import pyarrow.parquet as pq
import pytest

from basketloom.plans import promotion
from basketloom.plans.promotion import ModelRegistry, retrain_and_promote
from basketloom.plans.repair import repair_saved_model
from basketloom.sources.inputs import SCHEMAS
from tests.helpers import (
    create_arrow_table,
    assert_rows_equal,
    read_single_file,
    stopping_at,
    write_text,
)

FILES = ["freqItemset", "ItemsToRank", "FreqItems"]


@pytest.fixture
def saved(tmp_path):
    model_dir = tmp_path / "saved"
    model_dir.mkdir()
    itemset_lines = [
        "a[9]",
        "b[8]",
        "c[5]",
        "a b[7]",
        "a c[6]",
        "b c[4]",
        "a b c[3]",
        "a d[1]",
        "no count",
    ]
    for name, lines in zip(
        FILES, [itemset_lines, ["c 7", "b 7", "a 2", "d 30"], list("dcba")]
    ):
        write_text(model_dir / name, lines)
    return model_dir


def test_repair_drops_invalid_itemsets_with_reason_and_is_idempotent(
    spark, saved, tmp_path
):
    first_output = tmp_path / "once"
    second_output = tmp_path / "twice"
    repair_saved_model(spark, str(saved), str(first_output))
    repair_saved_model(spark, str(first_output), str(second_output))

    itemset_lines = ["a[9]", "b a[7]", "b[8]", "c b[4]", "c[5]"]
    expected = [itemset_lines, ["a 0", "b 1", "c 2", "d 3"], list("abcd")]
    assert [
        [read_single_file(output / name) for name in FILES]
        for output in (first_output, second_output)
    ] == [expected] * 2
    assert_rows_equal(
        spark.read.parquet(f"{first_output}/dropped_sets"),
        [
            (["a", "c"], 6, "count_above_subset"),
            (["a", "d"], 1, "missing_subset"),
            (["a", "b", "c"], 3, "dropped_subset"),
        ],
    )
    with pytest.raises(FileExistsError):
        repair_saved_model(spark, str(first_output), str(saved))


def test_promotion_is_resumable_and_idempotent_and_keeps_better_model(
    spark, saved, tmp_path
):
    (tmp_path / "D.dat.gz").write_bytes(gzip.compress(b"a x\na x\n"))
    tables = {
        "user_lines": [(1, "a"), (2, "z")],
        "user_picks": [(1, "x"), (1, "x"), (2, "0")],
    }
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(rows, SCHEMAS[name]), tmp_path / name)
    output = tmp_path / "registry"
    paths = list(
        map(str, [tmp_path, saved, *(tmp_path / name for name in tables), output])
    )
    registry = ModelRegistry(spark, str(output))

    with stopping_at(promotion, "_head_to_head"):
        retrain_and_promote(spark, *paths)
    assert registry.served()["model"] == "saved"

    expected_report = [("saved", 7, 2, 1, 0, 0, False), ("new", 2, 2, 1, 1, 1, True)]
    assert_rows_equal(
        retrain_and_promote(spark, *paths).drop("version"), expected_report
    )
    assert_rows_equal(
        registry.read(registry.served()["answers"]), [(1, "x", 1.0), (2, "0", None)]
    )
    files = set(output.rglob("*"))
    assert_rows_equal(
        retrain_and_promote(spark, *paths, num_partitions=3).drop("version"),
        expected_report,
    )
    assert set(output.rglob("*")) == files

    # A model trained on this data ties with the original saved model but loses to the served one.
    (tmp_path / "D.dat.gz").write_bytes(gzip.compress(b"a y\na y\n"))
    served_model = registry.served()
    expected_report = [("saved", 2, 2, 1, 1, 1, True), ("new", 2, 2, 1, 0, 0, False)]
    assert_rows_equal(
        retrain_and_promote(spark, *paths).drop("version"), expected_report
    )
    assert registry.served() == served_model
