"""Frequent itemsets, association rules and recommendations on Spark."""

from cartlore.functions.sets import distinct_items, item_set
from cartlore.operators.mining import mine_itemsets
from cartlore.operators.recommend import Recommender, match_rules, recommend
from cartlore.operators.rules import generate_rules
from cartlore.operators.support import count_support

__all__ = [
    "Recommender",
    "count_support",
    "distinct_items",
    "generate_rules",
    "item_set",
    "match_rules",
    "mine_itemsets",
    "recommend",
]
