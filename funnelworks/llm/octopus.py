"""Merkle multiproofs: inclusion proofs for many leaves of a forest, built from one shared set of nodes.

See Aumasson and Endignoux, "Improving stateless hash-based signatures" (2018), where this set is called an octopus.
The paths of neighbouring leaves converge quickly, and most siblings on them can be computed from the leaves
themselves. Only the remaining siblings need to be fetched, once each.

The roots of the forest's trees are the leaves of an additional tree, TOP_TREE, where leaf n is the root of tree n.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256
from typing import NamedTuple

TOP_TREE = -1

# (tree id, level counted from the leaves, index within the level)
Coordinate = tuple[int, int, int]
# Concatenated digests of a node's left siblings and of its right siblings.
Step = tuple[str, str]


class Proofs(NamedTuple):
    """The distinct proof `steps`, each leaf's path as bottom-up indices into `steps`, and each tree's root digest."""

    steps: list[Step]
    paths: dict[Coordinate, list[int]]
    roots: dict[int, str]


class MerkleMultiproof:
    """All nodes on the paths from `leaves` to the root. `tree_sizes` holds leaf counts for their trees and TOP_TREE."""

    def __init__(
        self, leaves: Iterable[Coordinate], tree_sizes: Mapping[int, int], arity: int
    ) -> None:
        self._leaves = set(leaves)
        indices_by_tree = defaultdict(set)
        for tree, _, index in self._leaves:
            indices_by_tree[tree].add(index)
        indices_by_tree[TOP_TREE] = set(indices_by_tree)
        self._runs = {
            tree: list(_runs(tree, indices, tree_sizes[tree], arity))
            for tree, indices in indices_by_tree.items()
        }

    def missing(self) -> list[Coordinate]:
        """Return the siblings that cannot be computed from the leaves, the minimal set needed to prove them all."""
        known = self._leaves | {(TOP_TREE, 0, tree) for tree in self._runs}
        sibling_groups = [
            group for tree_groups in self._runs.values() for group in tree_groups
        ]
        known.update(parent for parent, _ in sibling_groups)
        return [
            child
            for _, children in sibling_groups
            for child in children
            if child not in known
        ]

    def expand(self, known_digests: Mapping[Coordinate, str | None]) -> Proofs:
        """Build an individual proof for each leaf from the digests of the leaves and of the `missing` nodes.

        An absent digest is treated as an empty string, so the proofs resolve to a different root.
        """
        digests = defaultdict(
            str, {node: digest for node, digest in known_digests.items() if digest}
        )
        roots = {}
        for tree, sibling_groups in self._runs.items():
            for parent, children in sibling_groups:
                digests[parent] = sha256(
                    "".join([digests[child] for child in children]).encode()
                ).hexdigest()
            digests[TOP_TREE, 0, tree] = roots[tree] = digests[self._root(tree)]

        steps, paths = [], {}
        for tree, sibling_groups in reversed(self._runs.items()):
            paths[self._root(tree)] = (
                [] if tree == TOP_TREE else paths[TOP_TREE, 0, tree]
            )
            for parent, children in reversed(sibling_groups):
                child_digests = [digests[child] for child in children]
                for position, child in enumerate(children):
                    paths[child] = [len(steps), *paths[parent]]
                    steps.append(
                        (
                            "".join(child_digests[:position]),
                            "".join(child_digests[position + 1 :]),
                        )
                    )
        return Proofs(steps, {leaf: paths[leaf] for leaf in self._leaves}, roots)

    def _root(self, tree: int) -> Coordinate:
        return self._runs[tree][-1][0] if self._runs[tree] else (tree, 0, 0)


def _runs(
    tree: int, indices: Iterable[int], width: int, arity: int
) -> Iterator[tuple[Coordinate, list[Coordinate]]]:
    """Yield each ancestor of the given leaves together with its children, bottom-up."""
    level = 0
    while width > 1:
        indices = sorted({index // arity for index in indices})
        for parent in indices:
            children = range(parent * arity, min((parent + 1) * arity, width))
            yield (tree, level + 1, parent), [
                (tree, level, child) for child in children
            ]
        level, width = level + 1, -(-width // arity)
