"""Market-basket analytics on Spark: frequent itemsets, association rules and recommendations."""

from basketloom.operators.baskets import collect_baskets, tokenize_baskets
from basketloom.operators.itemsets import count_support
from basketloom.operators.mining import ItemsetModel, mine, mine_rows
from basketloom.operators.pairs import frequent_pairs
from basketloom.operators.recommend import Recommender, recommend
from basketloom.operators.rules import (
    association_rules,
    kept_rules,
    order_rules,
    prune_rules,
)
from basketloom.operators.support import Support
from basketloom.runtime.session import build_session

__all__ = [
    "ItemsetModel",
    "Recommender",
    "Support",
    "association_rules",
    "build_session",
    "collect_baskets",
    "count_support",
    "frequent_pairs",
    "kept_rules",
    "mine",
    "mine_rows",
    "order_rules",
    "prune_rules",
    "recommend",
    "tokenize_baskets",
]
