from collections import Counter
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark import Broadcast
from pyspark.sql import functions as F

from basketloom.runtime import joins
from basketloom.runtime.broadcasts import releasing_broadcasts, share
from basketloom.runtime.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    materialize_and_measure,
    partition_count,
    skewed_join,
)
from basketloom.runtime.numbering import add_row_numbers
from basketloom.runtime.workspace import new_scratch_path, get_checkpoint_dir
from tests.helpers import assert_rows_equal, create_df, plan_of, collect_rows


def make_stub_session(master, conf):
    """Build a minimal SparkSession stub for path resolution, since tests cannot start a cluster."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session, "run")
    second_path = new_scratch_path(session, "run")
    assert first_path.startswith("hdfs:///shared/run-") and first_path != second_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_missing_checkpoint_dir_raises_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, {}))


def test_few_wide_rows_can_exceed_broadcast_threshold(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "10000")
    assert fits_broadcast(spark.range(3).select(F.lit("x")))
    assert not fits_broadcast(spark.range(3).select(F.lit("x" * 5_000)))
    assert materialize_and_measure(spark.range(3).select(F.lit("x" * 5_000)))[1:] == (
        3,
        False,
    )
    assert materialize_and_measure(spark.range(0))[1:] == (0, True)


def test_only_broadcasts_created_inside_context_are_unpersisted(spark):
    share(spark, "outside")
    with patch.object(
        Broadcast, "unpersist", autospec=True
    ) as mock_unpersist, releasing_broadcasts():
        scoped_broadcast = share(spark, "inside")
    mock_unpersist.assert_called_once_with(scoped_broadcast)


def test_lookup_join_spreads_hot_key_across_partitions(spark, no_broadcasts, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(0, 1_600, numPartitions=16).select(
        F.lit("hot").alias("key")
    )
    joined_df = lookup_join(
        skewed_df, create_df(spark, [("hot", 1)], "key string, value int"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]

    assert "Broadcast" not in plan_of(joined_df)
    assert sum(partition_sizes) == 1_600 and max(partition_sizes) <= 800


def test_only_hot_keys_are_salted_when_both_sides_are_large(
    spark, no_broadcasts, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) as key"
    )
    right_df = spark.range(20_000).selectExpr("int(id) as key", "-id as value")
    with patch.object(joins, "salted_join", wraps=joins.salted_join) as salted_join_spy:
        joined_df = skewed_join(left_df, right_df, ["key"], "left")
    joined_rows = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))

    expected = [
        (key, -key if key < 20_000 else None) for (key,) in collect_rows(left_df)
    ]
    assert Counter(row[:2] for row in joined_rows) == Counter(expected)
    assert (
        max(
            Counter(partition for key, _, partition in joined_rows if key == 0).values()
        )
        <= 5_000
    )
    assert right_df.agg(F.sum(salted_join_spy.call_args.args[-1])).first()[0] < 20_050


def test_sort_merge_join_is_used_when_lookup_is_not_known_to_be_small(spark):
    df, lookup_df = spark.range(100), spark.range(3)
    unsalted_df = df.join(broadcast_if_small(False, lookup_df), "id")
    salted_df = lookup_join(df, lookup_df, ["id"], small=False)
    for plan in map(plan_of, (unsalted_df, salted_df)):
        assert "SortMergeJoin" in plan and "HashJoin" not in plan


def test_partition_count_scales_with_size_and_is_at_least_default_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_PARTITION_BYTES", 3_000)
    dfs = (spark.range(n).select(F.lit("x" * 98)) for n in (0, 1_000, 10_000))
    parallelism = spark.sparkContext.defaultParallelism
    assert list(map(partition_count, dfs)) == [parallelism, 101, 1_001]


def test_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_row_numbers(
        spark.range(0, 3_000, 3, numPartitions=5), [F.desc("id")], "place"
    )
    assert_rows_equal(numbered_df, [(2_997 - 3 * i, i) for i in range(1_000)])
