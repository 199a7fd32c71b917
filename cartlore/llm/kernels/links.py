"""Task-local aggregation of links, so that individual pairs are never shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class LinkAccumulator:
    """Tracks link counts and connected components (by union-find) for ``[node, copies]`` rows."""

    def __init__(self, members: pa.Table):
        self.nodes = members["node"]
        self.copies = members["copies"].to_numpy()
        self.n_links = np.zeros(len(members), np.int64)
        self.root = np.arange(len(members))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the rows at these indices. Each link must be added only once."""
        np.add.at(self.n_links, left, self.copies[right])
        np.add.at(self.n_links, right, self.copies[left])
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]

    def summary(self) -> pa.Table:
        """Return ``[node, relative, n_links]`` for rows with at least one link.

        ``relative`` is the root node of the row's connected component.
        """
        linked = np.flatnonzero(self.n_links)
        return pa.table(
            {
                "node": self.nodes.take(linked),
                "relative": self.nodes.take(self.root[linked]),
                "n_links": self.n_links[linked],
            }
        )
