"""Ingestion jobs that validate raw inputs and store them in the formats used to mine and score.

Each job writes its tables under ``output`` and returns its main result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import item_set, join_items, size_band
from cartlore.jobs.text_run import BASKET_INPUT
from cartlore.operators.balancing import assign_batches_round_robin
from cartlore.operators.baskets import scans_to_baskets, collect_baskets
from cartlore.operators.counting import (
    census_of,
    merge_duplicate_baskets,
    item_counts,
    with_weights,
)
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.rule_book import validate_rules
from cartlore.plans.materialize import checkpoint, union_all
from cartlore.plans.ordering import with_position
from cartlore.plans.sizing import prepare_lookup_table
from cartlore.sources.screening import screened
from cartlore.sources.sinks import write_ordered_text, write_table
from cartlore.sources.tables import as_tallies
from cartlore.sources.text import parsed_lines

# Columns that identify the source location of a loaded line.
LINE_LOCATION_COLUMNS = ("idx", "file_name", "byte_offset", "line_no")


def load_basket_lines(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write valid lines to the ``baskets`` table, counting duplicate tokens in ``n_repeats``."""
    n_duplicates = (F.col("n_tokens") - F.size("items")).alias("n_repeats")
    with screened(lines, f"{output}/quarantine", strict) as parsed:
        valid = parsed.located().filter("items IS NOT NULL")
        baskets = valid.select(*LINE_LOCATION_COLUMNS, _sorted_items(), n_duplicates)
        return write_table(baskets, f"{output}/baskets")


def load_profile_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write every line to the ``profiles`` table; invalid lines get null ``items`` and ``band``."""
    band = size_band(F.array_size("items")).alias("band")
    with parsed_lines(lines) as parsed:
        profiles = parsed.located().select(
            *LINE_LOCATION_COLUMNS, _sorted_items(), band
        )
        return write_table(profiles, f"{output}/profiles")


def split_profile_lines(
    lines: DataFrame, output: str, n_batches: int = 12, strict: bool = False
) -> DataFrame:
    """Write valid lines to ``batches/batch_no=N``, spreading each size band evenly across batches.

    Batches can be scored independently. Sorting by ``idx`` restores the input order.
    """
    with screened(lines, f"{output}/quarantine", strict) as parsed:
        valid = (
            parsed.indexed().filter("items IS NOT NULL").select("idx", _sorted_items())
        )
        batched = assign_batches_round_robin(valid, ["idx"], n_batches)
    batched.write.partitionBy("batch_no").parquet(f"{output}/batches")
    return batched


def quarantine_invalid_lines(inputs: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write each named input's invalid lines to ``quarantine``, with location and error reason."""
    reports = []
    for name, lines in inputs.items():
        with parsed_lines(lines) as parsed:
            reports.append(
                checkpoint(parsed.invalid().withColumn("input_name", F.lit(name)))
            )
    return write_table(union_all(reports), f"{output}/quarantine")


def publish_rules(rules: DataFrame, output: str) -> DataFrame:
    """Write valid rules to ``rules`` and the rest to ``quarantine``; return all with ``status``."""
    validated = checkpoint(validate_rules(rules))
    is_valid = F.col("status") == "ok"
    normalized = (
        validated.filter(is_valid)
        .withColumn("antecedent", item_set("antecedent"))
        .drop("status")
    )
    write_table(normalized.orderBy("rule_no"), f"{output}/rules")
    write_table(validated.filter(~is_valid).drop("rule_no"), f"{output}/quarantine")
    return validated


def load_scans(scans: DataFrame, output: str) -> DataFrame:
    """Convert a self-scan feed to baskets and write them to the ``baskets`` table."""
    return write_table(scans_to_baskets(scans), f"{output}/baskets")


def export_named_baskets(
    lines: DataFrame, products: DataFrame, output: str
) -> DataFrame:
    """Export ``lines`` of ``[basket_id, product]`` as basket text, ordered by ``basket_id``.

    Item names are looked up in ``products``, which has ``[product, name]``, and encoded by
    frequency rank. Codes start at 1 because 0 is reserved for "no recommendation", and the
    ``dictionary`` table maps them back to names. Returns the encoded ``[basket_id, items]``.
    """
    # Use each name's alphabetical position as a surrogate key until its frequency is known.
    names = with_position(products.select("name").dropna().distinct(), ["name"], "item")
    line_items = lines.join(
        prepare_lookup_table(products.join(names, "name").drop("name")), "product"
    )
    baskets = checkpoint(collect_baskets(line_items, ["basket_id"], "item"))
    dictionary = ItemDictionary(item_counts(baskets))
    item_codes = F.transform("ranks", lambda rank: rank + 1).alias("items")
    encoded = checkpoint(dictionary.encode(baskets).select("basket_id", item_codes))
    write_ordered_text(
        encoded, join_items("items"), "basket_id", f"{output}/{BASKET_INPUT}"
    )
    entries = dictionary.table.join(names, "item").select(
        F.col("rank") + 1, "name", "freq"
    )
    write_table(entries.toDF("item_no", "name", "n_baskets"), f"{output}/dictionary")
    return encoded


def compact_baskets(baskets: DataFrame, min_support: float, output: str) -> DataFrame:
    """Encode baskets as frequent-item ranks and merge duplicates into weighted rows.

    Writes the encoded baskets to ``codes`` and the item-to-rank mapping to ``dictionary``.
    """
    with census_of(baskets, min_support) as item_stats:
        dictionary = ItemDictionary.of_frequent(item_stats)
        write_table(dictionary.table, f"{output}/dictionary")
        return write_table(
            merge_duplicate_baskets(dictionary.encode(item_stats.baskets)),
            f"{output}/codes",
        )


def merge_tallies(
    baskets: DataFrame, weighted_baskets: DataFrame, output: str
) -> DataFrame:
    """Combine individual and pre-aggregated baskets into a ``merged`` table of ``[items, weight]``."""
    write_table(
        weighted_baskets.filter(F.zeroifnull("weight") <= 0), f"{output}/quarantine"
    )
    combined = with_weights(baskets).unionByName(as_tallies(weighted_baskets))
    return write_table(
        merge_duplicate_baskets(combined.select(_sorted_items(), "weight")),
        f"{output}/merged",
    )


def _sorted_items() -> Column:
    return F.sort_array("items").alias("items")
