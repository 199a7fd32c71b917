"""The table pipeline, and jobs that export or cross-check a mined model."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.jobs.settings import DEFAULT_SETTINGS, RunSettings
from cartlore.operators.counting import census_of
from cartlore.operators.mining import mine_itemsets
from cartlore.operators.rendering import render_itemsets, render_rules
from cartlore.operators.summaries import compare_itemsets
from cartlore.plans.materialize import checkpoint, summarized
from cartlore.sources.filesystem import fail_if_exists
from cartlore.sources.sinks import write_ordered_text, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedTables:
    """The three output tables written by a run."""

    itemsets: DataFrame
    rules: DataFrame
    recommendations: DataFrame


def run_tables(
    baskets: DataFrame,
    profiles: DataFrame,
    output: str,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> PublishedTables:
    """Write the ``itemsets``, ``rules`` and ``recommendations`` tables under ``output``."""
    paths = [f"{output}/{name}" for name in ("itemsets", "rules", "recommendations")]
    fail_if_exists(baskets.sparkSession, *paths)
    itemsets = write_table(settings.mine(baskets), paths[0])
    rules = write_table(settings.rules(itemsets), paths[1])
    with settings.recommending(profiles, rules) as recommendations:
        return PublishedTables(itemsets, rules, write_table(recommendations, paths[2]))


def export_model_text(itemsets: DataFrame, rules: DataFrame, output: str) -> DataFrame:
    """Export ``itemsets`` and ``rules`` as text and return their lines with a ``kind`` column."""
    fail_if_exists(itemsets.sparkSession, f"{output}/itemsets", f"{output}/rules")
    lines = checkpoint(
        render_rules(rules)
        .withColumn("kind", F.lit("rule"))
        .unionByName(
            render_itemsets(itemsets).withColumn("kind", F.lit("itemset")), True
        )
    )
    for kind in ("itemset", "rule"):
        write_ordered_text(
            lines.filter(F.col("kind") == kind), "line", "line", f"{output}/{kind}s"
        )
    return lines


def cross_check_miners(
    baskets: DataFrame, min_support: float, output: str, second_strategy: str = "join"
) -> DataFrame:
    """Mine with the sharded strategy and ``second_strategy``, and compare results by itemset size.

    Itemsets that are missing from one result or have mismatched counts are written to the
    ``differences`` table. Both miners share the initial item counts, but encode and search the
    baskets independently.
    """
    with census_of(baskets.select("items"), min_support) as item_stats:
        results = [
            mine_itemsets(item_stats, min_support, strategy=strategy)
            for strategy in ("sharded", second_strategy)
        ]
    is_match = F.col("first_freq").eqNullSafe(F.col("second_freq"))
    compared, (n_differences,) = summarized(
        compare_itemsets(*results), n=F.count_if(~is_match)
    )
    write_table(compared.filter(~is_match), f"{output}/differences")
    log.log(
        logging.WARNING if n_differences else logging.INFO,
        "%d itemsets differ",
        n_differences,
    )
    return compared.groupBy(F.size("items").alias("n_items")).agg(
        F.count("first_freq").alias("n_first"),
        F.count("second_freq").alias("n_second"),
        F.count_if(is_match).alias("n_agreeing"),
        F.zeroifnull(F.sum("first_freq")).alias("freq_sum"),
    )
