"""Gradient-boosted trees on binary features, trained on label counts and scored in Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlore.llm.columns import typed_literal


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees of equal ``depth`` whose leaf values sum to log odds.

    Node ``n`` (1-based) tests bit ``masks[n]`` and branches to ``2n + 1`` if set, else to ``2n``.
    """

    trees: list[dict[str, list]]
    depth: int

    def probability(self, feature_bits: Column) -> Column:
        """Return the positive-class probability for the bit-packed features ``feature_bits``."""

        def score_tree(tree: Column) -> Column:
            leaf = F.aggregate(
                F.sequence(F.lit(1), F.lit(self.depth)),
                F.lit(1),
                lambda node, _: 2 * node
                + (feature_bits.bitwiseAND(tree["masks"][node]) != 0).cast("int"),
            )
            return tree["leaves"][leaf - (1 << self.depth)]

        trees = typed_literal(
            self.trees, "array<struct<masks: array<long>, leaves: array<double>>>"
        )
        log_odds = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + score_tree(tree)
        )
        return (1 + F.tanh(log_odds / 2)) / 2


def fit_trees(
    feature_bits: np.ndarray,
    n_positive: np.ndarray,
    n_negative: np.ndarray,
    n_trees: int,
    depth: int,
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss, given the label counts for each feature vector."""
    learning_rate, l2_reg = 0.3, 1.0
    masks = 1 << np.arange(int(feature_bits.max(initial=1)).bit_length())
    features = feature_bits[:, None] & masks != 0
    log_odds, trees = np.zeros(len(feature_bits)), []
    for _ in range(n_trees):
        probabilities = (1 + np.tanh(log_odds / 2)) / 2
        neg_gradient = n_positive - (n_positive + n_negative) * probabilities
        hessian = (n_positive + n_negative) * probabilities * (1 - probabilities)
        node_ids = np.ones(len(feature_bits), np.int64)
        split_masks = [0]
        for node in range(1, 1 << depth):
            in_node = node_ids == node
            gains = sum(
                (neg_gradient[in_node] @ in_child) ** 2
                / (hessian[in_node] @ in_child + l2_reg)
                for in_child in (features[in_node], ~features[in_node])
            )
            split_masks.append(int(masks[gains.argmax()]))
            node_ids[in_node] = 2 * node + features[in_node, gains.argmax()]
        leaf_idx = node_ids - (1 << depth)
        leaf_values = learning_rate * np.bincount(leaf_idx, neg_gradient, 1 << depth)
        leaf_values /= np.bincount(leaf_idx, hessian, 1 << depth) + l2_reg
        log_odds += leaf_values[leaf_idx]
        trees.append({"masks": split_masks, "leaves": leaf_values.tolist()})
    return BoostedTrees(trees, depth)
