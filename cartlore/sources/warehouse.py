"""Derive baskets from general-purpose warehouse tables: orders, events and documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cartlore.functions.calendar import utc_date
from cartlore.operators.baskets import collect_baskets
from cartlore.sources.tables import read_repartitioned, read_table


def read_brand_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``[l_orderkey, items]`` with each order's brand IDs, e.g. 13 for ``Brand#13``."""
    brand_id = F.regexp_extract("p_brand", r"\ABrand#([0-9]{1,9})\z", 1).try_cast(
        "long"
    )
    brands = read_table(spark, folder, "part").select(
        "p_partkey", brand_id.alias("brand")
    )
    lines = read_table(spark, folder, "lineitem").join(
        brands, F.expr("l_partkey = p_partkey")
    )
    return collect_baskets(lines, ["l_orderkey"], "brand")


def read_brand_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``[basket_id, item, amount]`` (order, brand, cents) per validly priced line item."""
    brands = read_table(spark, folder, "part").select("p_partkey", "p_brand").dropna()
    lines = read_table(spark, folder, "lineitem").withColumnRenamed(
        "l_extendedprice", "price"
    )
    priced = lines.filter("price > 0 AND price < 1e9").join(
        brands, F.expr("l_partkey = p_partkey")
    )
    cents_expr = "bigint(round(double(price) * 100)) AS amount"
    return priced.selectExpr("l_orderkey AS basket_id", "p_brand AS item", cents_expr)


def read_nation_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``[l_orderkey, items]`` with each order's supplier nations, as nation key + 1."""
    suppliers = read_table(spark, folder, "supplier")
    lines = read_table(spark, folder, "lineitem").join(
        suppliers, F.expr("l_suppkey = s_suppkey")
    )
    return collect_baskets(lines, ["l_orderkey"], F.col("s_nationkey").cast("long") + 1)


def read_urgent_purchases(
    spark: SparkSession, folder: str, baskets: DataFrame
) -> DataFrame:
    """Join ``baskets`` to urgent orders and return ``[user_id, item]`` for each purchased item."""
    urgent_orders = read_table(spark, folder, "orders").filter(
        F.col("o_orderpriority") == "1-URGENT"
    )
    joined = baskets.join(urgent_orders, F.expr("l_orderkey = o_orderkey"))
    return joined.select(
        F.col("o_custkey").alias("user_id"), F.explode("items").alias("item")
    )


def read_user_day_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``[user_id, day, items]`` with the event types, as stored, per user and day."""
    events = read_table(spark, folder, "events")
    is_tz_aware = isinstance(events.schema["ts"].dataType, TimestampType)
    dated = events.withColumn(
        "day", utc_date("ts") if is_tz_aware else F.col("ts").cast("date")
    )
    return collect_baskets(dated, ["user_id", "day"], "event_type")


def read_word_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``[doc_id, items]`` with the distinct ``[a-z]+`` tokens of each lowercased document.

    Documents with no tokens are dropped.
    """
    words = F.array_remove(
        F.array_distinct(F.split(_lower_to_ascii("text"), "[^a-z]+")), ""
    )
    # Use a generator to block predicate pushdown, which would tokenize each document twice.
    items = F.explode(F.array(words)).alias("items")
    return (
        read_repartitioned(spark, folder, "documents")
        .select("doc_id", items)
        .filter("size(items) > 0")
    )


def _lower_to_ascii(text_col: str) -> Column:
    """Lowercase the characters that map to a-z, without loading the Unicode case tables."""
    dotted_i = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
    normalized = F.replace(text_col, F.lit(dotted_i), F.lit(dotted_i.lower()))
    return F.translate(
        normalized, ascii_uppercase + "\N{KELVIN SIGN}", ascii_lowercase + "k"
    )
