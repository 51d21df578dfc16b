"""Vectorised, array-backed Huffman trees, which give frequent leaves short paths."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Huffman trees whose internal nodes store their branch weights in ``masses``.

    A link is the flat index into ``masses`` of the branch leading to a leaf or node. Roots have
    link -1, as does the leaf of a single-leaf tree.
    """

    leaf_links: np.ndarray
    node_links: np.ndarray
    masses: np.ndarray

    @classmethod
    def grow(cls, tree_ids: np.ndarray, weights: np.ndarray, arity: int) -> "Forest":
        """Build trees with ``arity`` branches per node from each leaf's tree id and weight."""
        n_leaves, n_nodes = len(tree_ids), 0
        items = np.arange(n_leaves)
        links = np.full(2 * n_leaves, -1, np.int32)
        nodes = [np.zeros((0, arity), np.float32)]
        while len(order := np.flatnonzero(np.bincount(tree_ids)[tree_ids] > 1)):
            order = order[np.lexsort((weights[order], tree_ids[order]))]
            items = items[order]
            tree_ids = tree_ids[order]
            weights = weights[order]
            sizes = np.bincount(tree_ids)
            # Pad each tree's lowest-weight node with empty branches so all other nodes are full.
            padding = (1 - sizes) % (arity - 1)
            positions = (
                np.arange(len(items)) - (np.cumsum(sizes) - sizes - padding)[tree_ids]
            )
            min_parent_weights = np.bincount(tree_ids, weights * (positions < arity))
            n_mergeable = (
                np.bincount(tree_ids, weights <= min_parent_weights[tree_ids]) + padding
            )
            is_merged = positions < (n_mergeable // arity * arity)[tree_ids]
            branches = positions[is_merged] % arity
            is_last = branches == arity - 1
            parents = np.cumsum(is_last) - is_last
            new_nodes = np.zeros((is_last.sum(), arity))
            new_nodes[parents, branches] = weights[is_merged]
            links[items[is_merged]] = (n_nodes + parents) * arity + branches
            items = np.concatenate(
                [items[~is_merged], n_leaves + n_nodes + np.arange(len(new_nodes))]
            )
            tree_ids = np.concatenate(
                [tree_ids[~is_merged], tree_ids[is_merged][is_last]]
            )
            weights = np.concatenate([weights[~is_merged], new_nodes.sum(axis=1)])
            nodes.append(new_nodes.astype(np.float32))
            n_nodes += len(new_nodes)
        return cls(
            links[:n_leaves],
            links[n_leaves : n_leaves + n_nodes],
            np.concatenate(nodes),
        )

    def climb(
        self, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse from ``leaves`` to their roots, one level at a time.

        Yields the indices into ``leaves`` of the paths still active, with their nodes and branches.
        """
        active = np.arange(len(leaves))
        links = self.leaf_links.take(leaves)
        while len(non_root := np.flatnonzero(links >= 0)):
            active = active.take(non_root)
            links = links.take(non_root)
            nodes = links // self.masses.shape[1]
            yield active, nodes, links - nodes * self.masses.shape[1]
            links = self.node_links.take(nodes)
