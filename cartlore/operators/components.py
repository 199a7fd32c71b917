"""Connected components of a graph of items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.kernels.graph import connect
from cartlore.plans.materialize import checkpoint
from cartlore.plans.sizing import prepare_lookup_table
from cartlore.plans.tasks import build_task_schema


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``[node, component]`` for a two-column edge list, using the minimum node as the label.

    Alternates large-star and small-star operations until every component is a star (Kiveris et
    al., "Connected components in MapReduce and beyond", 2014), which converges quickly even for
    long chains. After each iteration, every task also merges the components within its own
    partition, which eliminates most of the iterations.
    """
    endpoints = [F.col(name) for name in links.columns]
    edges = links.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = _connect_locally(edges.filter(F.col("high") != F.col("low")))
    while not _is_star_forest(edges):
        edges = _connect_locally(_small_star(_large_star(edges)))
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return members.unionByName(roots.distinct())


def _connect_locally(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.distinct().mapInArrow(connect, build_task_schema(edges)).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_lookup_table(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    smallest = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = edges.join(smallest, "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_smallest_neighbours(edges), "high")
    return joined.select(node.alias("high"), F.col("smallest").alias("low"))
