"""Helpers to build, collect and inspect small test DataFrames."""

import contextlib
import io
import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlore.plans.limits import overridden
from cartlore.session import build_session

START = datetime(2025, 1, 6, tzinfo=timezone.utc)


def start_session(checkpoint_dir):
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def disable_partition_coalescing(spark):
    """Temporarily disable AQE coalescing so small inputs stay spread across shuffle partitions."""
    return overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


def at(minutes):
    return START + timedelta(minutes=minutes)


def make_frame(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def basket_frame(spark, baskets, item_type="long"):
    return make_frame(
        spark, f"basket_id long, items array<{item_type}>", enumerate(baskets)
    )


def profile_frame(spark, profiles):
    return make_frame(spark, "user_id long, items array<long>", enumerate(profiles))


def rule_frame(spark, rules):
    schema = "rule_id long, antecedent array<long>, consequent long, confidence double"
    return make_frame(
        spark, schema, [(rule_id, *rule) for rule_id, rule in enumerate(rules)]
    )


def itemset_frame(spark, itemset_counts, n_baskets=0):
    rows = [(items, freq, n_baskets) for items, freq in itemset_counts.items()]
    return make_frame(spark, "items array<long>, freq long, n_baskets long", rows)


def collect_rows(df, *columns):
    """Collect rows into a Counter of tuples, converting array values to tuples."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value
            for value in record.values()
        )
        for record in records
    )


def collect_itemset_counts(itemsets_df):
    """Return ``{items: freq}``, asserting that there are no duplicate itemsets."""
    rows = collect_rows(itemsets_df, "items", "freq")
    counts = dict(rows.keys())
    assert len(counts) == rows.total()
    return counts


def explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def shuffled_columns(df):
    """Return the names of the columns that pass through any shuffle in the plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", explain_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def count_shuffled_rows(df, column):
    """Execute ``df`` and count the records written by shuffles that include ``column``."""

    def count_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return n_written + sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def read_output_lines(output_dir):
    """Read the lines of all part files in a text output directory, in filename order."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def random_sets(seed, n_sets, n_items=12, longest=7):
    """Generate sets of skewed item IDs, including 0 and -1. Sets may be empty or duplicated."""
    rng = random.Random(seed)
    items = range(-1, n_items - 1)
    weights = [1 / (2 + n) for n in range(n_items)]
    samples = (
        rng.choices(items, weights, k=rng.randint(0, longest)) for _ in range(n_sets)
    )
    return [sorted(set(sample)) for sample in samples]


def random_rules(seed, n_rules, n_items=12):
    """Generate ``(antecedent, consequent, confidence)`` rules with many ties and some duplicates."""
    rng = random.Random(seed)
    return [
        (
            antecedent,
            rng.choice(sorted({*range(-1, n_items)} - {*antecedent})),
            rng.randint(0, 4) / 4,
        )
        for antecedent in random_sets(seed, n_rules, n_items)
        if antecedent
    ]
