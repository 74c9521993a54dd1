"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

LLOYD_STEPS = 10
MAX_DEPTH = 32


@dataclass(frozen=True)
class Node:
    """A tree node with one centre per child. Each child is a node or a leaf id; nearby leaves have nearby ids."""

    centres: np.ndarray
    children: list["Node | int"]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by following the nearest centre at every level."""
        assignments = squared_distances(vectors, self.centres).argmin(axis=1)
        leaf_ids = np.empty(len(vectors), np.int32)
        for branch in np.unique(assignments):
            child = self.children[branch]
            mask = assignments == branch
            leaf_ids[mask] = (
                child if isinstance(child, int) else child.leaves_of(vectors[mask])
            )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids best-bin-first: descend to a leaf, queue unexplored branches and resume at the nearest."""
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self)]
        while queue:
            *_, node = heapq.heappop(queue)
            while not isinstance(node, int):
                distances = ((node.centres - query) ** 2).sum(axis=1).tolist()
                (*_, node), *unexplored = sorted(
                    zip(distances, tiebreaker, node.children, strict=False)
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def build_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
) -> Node:
    """Recursively split the sample by k-means until each cluster has at most ``leaf_size`` vectors or can't be split."""
    rng = np.random.default_rng(seed)
    leaf_ids = count()

    def build_node(vectors: np.ndarray, depth: int) -> Node:
        centres, assignments = _kmeans(vectors, branching, rng)
        clusters = [vectors[assignments == branch] for branch in range(len(centres))]
        can_split = len(centres) > 1 and depth < MAX_DEPTH
        children = [
            (
                build_node(cluster, depth + 1)
                if can_split and len(cluster) > leaf_size
                else next(leaf_ids)
            )
            for cluster in clusters
        ]
        return Node(centres, children)

    return build_node(sample, 1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Fast, but rounding error grows with the row norms."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return centres and assignments from Lloyd's algorithm with k-means++ initialisation, dropping empty clusters."""
    centres = vectors[[rng.integers(len(vectors))]]
    min_sq_dist = ((vectors - centres[0]) ** 2).sum(axis=1)
    while len(centres) < n_clusters and min_sq_dist.sum() > 0:
        centres = np.vstack(
            [
                centres,
                vectors[rng.choice(len(vectors), p=min_sq_dist / min_sq_dist.sum())],
            ]
        )
        min_sq_dist = np.minimum(
            min_sq_dist, ((vectors - centres[-1]) ** 2).sum(axis=1)
        )
    for _ in range(LLOYD_STEPS):
        nonempty_clusters, assignments = np.unique(
            squared_distances(vectors, centres).argmin(axis=1), return_inverse=True
        )
        membership = np.arange(len(nonempty_clusters))[:, None] == assignments
        centres = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centres, assignments
