"""Text formatting for itemsets and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import join_items
from cartlore.operators.dictionary import ItemDictionary


def sort_items_rarest_first(itemsets: DataFrame) -> DataFrame:
    """Sort each mined itemset's ``items`` by frequency ascending, then by item descending."""
    by_rank = ItemDictionary.of_itemsets(itemsets).restrict(itemsets)
    return by_rank.withColumn("items", F.reverse("items"))


def render_plain_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return ``[line, freq]`` with lines like ``7 2``."""
    return sort_items_rarest_first(itemsets).select(
        join_items("items").alias("line"), "freq"
    )


def render_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return ``[label, freq, line]`` with lines like ``{7,2}: 31``."""
    label = F.format_string("{%s}", join_items("items", ","))
    labelled = sort_items_rarest_first(itemsets).select(label.alias("label"), "freq")
    return labelled.withColumn(
        "line", F.concat_ws(": ", "label", F.col("freq").cast("string"))
    )


def render_rules(rules: DataFrame) -> DataFrame:
    """Return ``[label, freq, confidence, line]`` with lines like ``{2, 7} => 3: 0.5``."""
    label = F.format_string("{%s} => %s", join_items("antecedent", ", "), "consequent")
    line = F.concat_ws(": ", "label", F.col("confidence").cast("string"))
    return rules.select(label.alias("label"), "freq", "confidence").withColumn(
        "line", line
    )
