from pyspark.sql import functions as F

from basketloom.llm import screening
from basketloom.llm.frames import row_key
from basketloom.llm.screening import BitFilter, join_findings
from tests.helpers import assert_rows_equal, create_df
from tests.llm.texts import DOCS_SCHEMA


def count_passing_rows(bit_filter, df):
    return df.filter(bit_filter.may_hold(F.xxhash64("id"))).count()


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    bit_filter = BitFilter.of(spark.range(1_000), F.xxhash64("id"))
    assert count_passing_rows(bit_filter, spark.range(1_000)) == 1_000
    assert count_passing_rows(bit_filter, spark.range(1_000, 101_000)) < 50


def test_filter_at_size_limit_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(screening, "MAX_WORDS", 7)
    bit_filter = BitFilter.of(spark.range(1_000), F.xxhash64("id"))
    assert len(bit_filter.words) == 7
    assert count_passing_rows(bit_filter, spark.range(1_000)) == 1_000


def test_join_findings_handles_null_and_duplicate_ids(spark, either_join):
    marked = [(None, "a"), (1, "a"), (2, None)]
    unmarked = [(None, "b"), (1, "b"), (3, None)]
    findings = create_df(spark, marked, DOCS_SCHEMA).select(
        *row_key(), F.lit(True).alias("marked")
    )
    joined = join_findings(
        create_df(spark, 2 * marked + unmarked, DOCS_SCHEMA), findings
    ).select("row.*", "marked")
    assert_rows_equal(
        joined,
        [(*row, True) for row in 2 * marked] + [(*row, None) for row in unmarked],
    )
