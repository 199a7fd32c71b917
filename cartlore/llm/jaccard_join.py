"""Jaccard similarity self-join on the word n-grams of documents, using MinHash LSH banding.

1. Signatures are computed map-side, and texts with the same words are collapsed into one node.
2. Nodes are shuffled by band hash. Only nodes that share a bucket remain candidates.
3. Each node is grouped by ``home``, the smallest node hash in any of its buckets, and groups are
   split into bounded-size blocks. A text is routed to the tiles that pair its block with each
   block sharing one of its buckets: usually one tile, instead of one row per band or candidate.
4. Tiles verify candidates against the full n-gram sets, so no link is below the threshold.

Bucket sizes are not capped. A skewed group of near duplicates is first clustered in linear time,
and texts connected by that pass are not compared with each other. When links are counted, the
pass connects texts so close to the group's common shingles that any two must be linked; all other
texts are still compared with every candidate. When only clusters are needed, the pass just
compares each block of the group with its adjacent blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.llm.columns import first_row_per_group, make_chunked_udf, sanitize_text
from cartlore.llm.kernels.shingles import near_centre, sign, verify
from cartlore.llm.links import compare_in_tiles, with_duplicate_clusters
from cartlore.operators.components import connected_components
from cartlore.plans.materialize import checkpoint, union_all
from cartlore.plans.sizing import prepare_lookup_table, measured


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose ``n_words``-word shingles have Jaccard similarity >= ``threshold``.

    Text is lowercased and split on whitespace. A text shorter than ``n_words`` is a single
    shingle, so it links only to its duplicates. Null, empty and blank texts are treated as equal.

    A pair at the threshold is found with probability at least ``recall``, and more similar pairs
    with higher probability. A block is limited to about ``block_texts`` texts or ``block_bytes``
    bytes. A group with more than ``crowd_blocks`` blocks is treated as skewed.
    """

    threshold: float = 0.8
    n_words: int = 5
    recall: float = 0.999
    max_hashes: int = 160
    block_texts: int = 512
    block_bytes: int = 2 << 20
    crowd_blocks: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.n_words >= 1):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and n_words positive"
            )

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows per band)`` for the strictest banding that meets ``recall``."""
        for n_rows in range(self.max_hashes, 0, -1):
            p_match = self.threshold**n_rows
            if 1 - (1 - p_match) ** (self.max_hashes // n_rows) >= self.recall:
                min_bands = (
                    math.log1p(-self.recall) / math.log1p(-p_match)
                    if p_match < 1
                    else 1
                )
                return math.ceil(min_bands), n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``[doc_id, class_id, n_links, kept]`` for every row, ignoring other columns.

        ``n_links`` counts the other directly linked rows, including duplicate rows. ``class_id``
        is the smallest id in the cluster, and that document is marked ``kept``; a null id is kept
        only if the cluster has no other id. Empty input produces empty output.
        """
        is_kept = F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
        clustered = self._classified(docs, counts_links=True)
        return clustered.select("doc_id", "class_id", "n_links", is_kept)

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each cluster, with all its columns."""
        components = (
            self._classified(docs, counts_links=False)
            .select("key", "component")
            .dropna()
        )
        rows = docs.select(F.struct("*").alias("row"), _row_key())
        rows = rows.join(prepare_lookup_table(components.distinct()), "key", "left")
        is_linked = F.col("component").isNotNull()
        order_by = F.asc_nulls_last("row.doc_id")
        deduped = first_row_per_group(rows.filter(is_linked), "component", order_by)
        return rows.filter(~is_linked).select("row.*").union(deduped)

    def _classified(self, docs: DataFrame, counts_links: bool) -> DataFrame:
        rows, nodes = self._signed(docs)
        collisions = _find_bucket_collisions(nodes)
        node_groups = collisions.groupBy("node", "n_bytes").agg(
            F.min("home").alias("home")
        )
        node_blocks = self._in_blocks(node_groups)
        link_counts = []
        skewed = measured(node_blocks.filter(F.col("n_blocks") > self.crowd_blocks))
        if skewed.n_rows:
            if counts_links:
                link_counts.append(
                    self._cliques(docs, nodes, skewed.rows.select("node", "block"))
                )
                components = link_counts[0].selectExpr("node", "relative AS component")
            else:
                link_counts.append(
                    checkpoint(
                        self._verified(
                            docs, nodes, _route_to_adjacent_blocks(skewed.rows)
                        )
                    )
                )
                components = connected_components(
                    link_counts[0].select("node", "relative")
                )
            group_key = F.nvl2("component", F.xxhash64("component", F.lit(0)), "home")
            node_blocks = self._in_blocks(
                node_groups.join(components, "node", "left").withColumn(
                    "home", group_key
                )
            )
        link_counts.append(
            self._verified(
                docs, nodes, _route_to_candidate_blocks(collisions, node_blocks)
            )
        )
        return with_duplicate_clusters(rows, "doc_id", nodes, union_all(link_counts))

    def _signed(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compute MinHash signatures and collapse texts with the same words into nodes.

        Returns the ``[key, doc_id, node]`` rows and the nodes, each with a representative row key.
        """
        signature_udf = make_chunked_udf(
            partial(sign, self.n_words, *self.banding()),
            "node binary, bands array<long>",
        )
        n_bytes = F.octet_length(sanitize_text()).alias("n_bytes")
        signatures = docs.select(
            _row_key(), n_bytes, signature_udf(sanitize_text()).alias("signature")
        )
        rows = checkpoint(
            signatures.select("key", "key.doc_id", "n_bytes", "signature.*")
        )
        grouped = rows.groupBy("node").agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min(F.struct("n_bytes", "key", "bands")).alias("shortest"),
        )
        nodes = checkpoint(grouped.select("node", "copies", "first_id", "shortest.*"))
        return rows.select("key", "doc_id", "node"), nodes

    def _in_blocks(self, node_groups: DataFrame) -> DataFrame:
        """Hash-partition groups into ``n_blocks``, adding each node's ``part`` and ``block``."""
        effective_bytes = F.greatest(
            F.col("n_bytes"), F.lit(self.block_bytes // self.block_texts)
        )
        n_blocks = F.ceil(F.sum(effective_bytes) / self.block_bytes).alias("n_blocks")
        large_groups = node_groups.groupBy("home").agg(n_blocks).filter("n_blocks > 1")
        sized = node_groups.join(
            prepare_lookup_table(large_groups), "home", "left"
        ).fillna(1, ["n_blocks"])
        salted = sized.withColumn(
            "part", F.pmod(F.xxhash64("home", "node"), "n_blocks")
        )
        return salted.withColumn("block", F.xxhash64("home", "part"))

    def _cliques(
        self, docs: DataFrame, nodes: DataFrame, blocks: DataFrame
    ) -> DataFrame:
        """Count the links within cliques of ``[node, block]`` rows close to the same centre."""
        clique_kernel = partial(near_centre, self.n_words, self.threshold)

        def find_clique_members(block: pa.Table) -> pa.Table:
            return clique_kernel(block)

        by_block = _with_text_and_counts(docs, nodes, blocks).groupBy("block")
        members = by_block.applyInArrow(
            find_clique_members, "node binary, copies long, centre binary"
        )
        members = checkpoint(members)
        cliques = members.groupBy("centre").agg(
            F.min("node").alias("relative"), F.sum("copies").alias("size")
        )
        linked_members = members.join(prepare_lookup_table(cliques), "centre").filter(
            "size > copies"
        )
        return linked_members.selectExpr("node", "relative", "size - copies AS n_links")

    def _verified(
        self, docs: DataFrame, nodes: DataFrame, routes: DataFrame
    ) -> DataFrame:
        members = _with_text_and_counts(docs, nodes, routes).select(
            "node", "copies", "text", "block", F.explode("partners").alias("partner")
        )
        return compare_in_tiles(members, partial(verify, self.n_words, self.threshold))


def _row_key() -> Column:
    """Build a join key that identifies a document even if its id is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _with_text_and_counts(
    docs: DataFrame, nodes: DataFrame, selected: DataFrame
) -> DataFrame:
    """Add ``text`` and the ``copies`` count to ``selected``, which has one row per ``node``."""
    lookup = nodes.select("node", "copies", "key").join(selected, "node")
    texts = docs.select(_row_key(), sanitize_text().alias("text")).join(
        prepare_lookup_table(lookup), "key"
    )
    return texts.distinct()


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return ``[bucket, node, n_bytes, home]`` for LSH buckets with more than one node."""
    entries = nodes.select("node", "n_bytes", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min(F.xxhash64("node")).alias("home")
    )
    return checkpoint(
        entries.join(
            prepare_lookup_table(buckets.filter("size > 1").drop("size")), "bucket"
        )
    )


def _route_to_adjacent_blocks(skewed: DataFrame) -> DataFrame:
    """Pair each block of a skewed group with itself and its two neighbours in a ring.

    Returns ``[node, block, partners]``.
    """
    ring = (
        F.expr(f"xxhash64(home, pmod(part + {offset}, n_blocks))")
        for offset in (-1, 0, 1)
    )
    return skewed.select(
        "node", "block", F.array_distinct(F.array(*ring)).alias("partners")
    )


def _route_to_candidate_blocks(
    collisions: DataFrame, node_blocks: DataFrame
) -> DataFrame:
    """Return ``[node, block, partners]``, listing the blocks that hold each node's candidates."""
    blocks = node_blocks.drop("n_bytes", "n_blocks", "part")
    bucket_blocks = checkpoint(
        collisions.select("bucket", "node")
        .join(prepare_lookup_table(blocks), "node")
        .groupBy("bucket", *blocks.drop("node").columns)
        .agg(F.collect_list("node").alias("nodes"))
    )
    block_pairs = (
        _find_cross_component_candidates(bucket_blocks)
        .filter("block != partner OR size(nodes) > 1")
        .groupBy("block", "partner")
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
    )
    routes = block_pairs.select(F.explode("nodes").alias("node"), "block", "partner")
    return routes.groupBy("node", "block").agg(
        F.collect_list("partner").alias("partners")
    )


def _find_cross_component_candidates(bucket_blocks: DataFrame) -> DataFrame:
    """Pair each block with every ``partner`` in the same bucket, unless they share a component."""
    partners = bucket_blocks.selectExpr(
        "bucket", "home AS far_home", "block AS partner"
    )
    if "component" not in bucket_blocks.columns:
        return bucket_blocks.join(partners, "bucket")
    group_pairs = bucket_blocks.join(partners.drop("partner").distinct(), "bucket")
    unresolved_pairs = group_pairs.filter("component IS NULL OR home != far_home")
    return unresolved_pairs.join(partners, ["bucket", "far_home"])
