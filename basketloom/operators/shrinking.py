"""Remove unreachable rules from a priority-ordered rule list.

A rule fires for a basket that contains its antecedent, lacks its consequent, and matches no earlier
rule. The last condition requires the basket to contain the consequent of every earlier rule whose
antecedent it contains. The smallest basket a rule could fire for is therefore the closure of its
antecedent under the earlier rules. The rule is reachable if and only if that closure does not
contain its consequent.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.containment import SetMatcher
from basketloom.runtime.numbering import add_model_row_numbers
from basketloom.runtime.workspace import carry_over


def serving_rules(ordered_rules: DataFrame) -> DataFrame:
    """Filter the output of ``order_rules`` to reachable rules and add a 0-based ``serving_no``.

    Every basket's first match is unchanged. Each iteration expands only the closures that changed
    in the previous one, and the longest chain of rules bounds the number of iterations.
    """
    rules = ordered_rules.select(
        "antecedent", "consequent", F.col("rule_no").alias("adder")
    )
    matcher = SetMatcher(rules, "antecedent", "consequent")
    frontier = ordered_rules.selectExpr(
        "rule_no", "antecedent as items", "consequent as wanted"
    )
    unreachable = []
    while True:
        matches = matcher.aggregate(
            frontier, ["rule_no"], ["consequent"], {"by": ("min", "adder")}
        )
        added = matches.filter("by < rule_no").groupBy("rule_no")
        added = added.agg(F.collect_list("consequent").alias("added"))
        updated = carry_over(frontier.join(added, "rule_no"))
        is_unreachable = F.array_contains("added", F.col("wanted"))
        unreachable.append(updated.filter(is_unreachable).select("rule_no"))
        frontier = (
            updated.filter(~is_unreachable)
            .withColumn("items", F.concat("items", "added"))
            .drop("added")
        )
        if frontier.isEmpty():
            break
    reachable = ordered_rules.join(
        reduce(DataFrame.union, unreachable), "rule_no", "left_anti"
    )
    return add_model_row_numbers(reachable, ["rule_no"], "serving_no").rows
