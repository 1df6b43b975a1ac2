from pyspark.sql import functions as F

from basketloom.learning.features import materialize_deterministically


def test_partition_size_stays_bounded_as_training_data_grows(spark):
    def get_max_partition_size(n_rows):
        df = spark.range(n_rows).withColumn("filler", F.repeat(F.lit("x"), 10_000))
        partition_sizes = (
            materialize_deterministically(df, "id")
            .groupBy(F.spark_partition_id())
            .count()
        )
        return partition_sizes.agg(F.max("count")).first()[0]

    assert get_max_partition_size(12_000) < 1.3 * get_max_partition_size(3_000)
