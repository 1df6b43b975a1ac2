"""Track the monthly validity periods of item-to-item association rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketloom.functions.calendar import month_start
from basketloom.functions.ratios import ratio_at_least
from basketloom.operators.affinity import generate_pair_rules
from basketloom.operators.pairs import frequent_pairs
from basketloom.operators.support import Support
from basketloom.runtime.workspace import materialize
from basketloom.sources.tables import Table, distinct_partition_values

_SCHEMA = (
    "antecedent string, consequent string, valid_from date, valid_to date, freq long"
)


class RuleHistory:
    """One row per rule and period of consecutive months, with ``freq`` summed over the period.

    ``valid_to`` is the exclusive end date, or null if the rule holds in the latest month. Periods
    are derived from the stored monthly rules, so months can arrive in any order: a late month
    extends or merges periods, and reprocessing a month overwrites its partition.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, f"{path}/periods")
        self._monthly = Table(spark, f"{path}/months", partition_by="month")

    def read(self) -> DataFrame:
        """Return all recorded validity periods."""
        return self.table.read_or_empty(_SCHEMA)

    def merge_baskets(
        self, dated_baskets: DataFrame, support: Support, min_confidence: float
    ) -> None:
        """Mine rules for every month in the input in a single run and merge them into the history."""
        baskets = materialize(
            dated_baskets.select(month_start("basket_day").alias("month"), "items")
        )
        rules = generate_pair_rules(
            frequent_pairs(baskets, support, by=["month"]), by=["month"]
        )
        confident_rules = rules.filter(
            ratio_at_least("freq", "antecedent_freq", min_confidence)
        )
        self._merge(distinct_partition_values(baskets, F.col("month")), confident_rules)

    def merge_month(self, month: date, rules: DataFrame) -> None:
        """Open, extend and close validity periods using the rules for the month starting on ``month``.

        A missing month leaves a gap in every rule's history until it is merged.
        """
        self._merge([month], rules.withColumn("month", F.lit(month)))

    def _merge(self, months: list[date], rules: DataFrame) -> None:
        # Add a placeholder row per month so that months with no rules are still recorded.
        placeholders = self.table.spark.range(1).select(
            F.explode(F.lit(months).cast("array<date>"))
        )
        monthly_rules = rules.select("month", "antecedent", "consequent", "freq")
        monthly_rules = monthly_rules.unionByName(
            placeholders.toDF("month"), allowMissingColumns=True
        )
        self._monthly.replace_partitions(monthly_rules, months)
        latest_month = max(self._monthly.partitions(), default=None)
        self.table.replace(
            _merge_consecutive_months(self._monthly.read().dropna(), latest_month)
        )


def _merge_consecutive_months(
    monthly_rules: DataFrame, latest_month: str | None
) -> DataFrame:
    """Merge consecutive months into periods (gaps and islands). Assumes one row per rule and month."""
    rule_keys = ["antecedent", "consequent"]
    row_number = F.row_number().over(Window.partitionBy(*rule_keys).orderBy("month"))
    end_month = F.max("month")
    valid_to = F.when(
        end_month < F.lit(latest_month).cast("date"), F.add_months(end_month, 1)
    )
    return (
        monthly_rules.withColumn("run", F.add_months("month", -row_number))
        .groupBy(*rule_keys, "run")
        .agg(F.min("month"), valid_to, F.sum("freq"))
        .drop("run")
        .toDF(*rule_keys, "valid_from", "valid_to", "freq")
    )
