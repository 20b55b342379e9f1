"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa

from docketry.llm.arrays import to_list_array

TREE_SCHEMA = (
    "centres ARRAY<DOUBLE>, first_children ARRAY<BIGINT>, child_counts ARRAY<BIGINT>"
)

_LLOYD_STEPS = 12


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `num_clusters` centroids with k-means++ initialization, dropping empty clusters."""
    centroids = [points[rng.integers(len(points))]]
    sq_distances = np.inf
    while (
        len(centroids) < num_clusters
        and (
            sq_distances := np.minimum(
                sq_distances, ((points - centroids[-1]) ** 2).sum(axis=1)
            )
        ).any()
    ):
        centroids.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
    centroids = np.array(centroids)
    for _ in range(_LLOYD_STEPS):
        labels = _assign_clusters(points, centroids)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids[np.unique(_assign_clusters(points, centroids))]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree storing each node's centroid and child ids. Node 0 is the root, and leaves have no children."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        max_leaf_size: float,
        branching_factor: int,
        seed: int = 0,
    ) -> "KMeansTree":
        """Build a tree by splitting nodes until each leaf has at most `max_leaf_size` points or only identical ones."""
        rng = np.random.default_rng(seed)
        centroids = [points.mean(axis=0)]
        members = [np.arange(len(points))]
        children = []
        while len(children) < len(members):
            indices, first_child = members[len(children)], len(members)
            num_clusters = min(branching_factor, ceil(len(indices) / max_leaf_size))
            if (
                num_clusters > 1
                and len(child_centroids := _kmeans(points[indices], num_clusters, rng))
                > 1
            ):
                labels = _assign_clusters(points[indices], child_centroids)
                centroids.extend(child_centroids)
                members.extend(
                    indices[labels == label] for label in range(len(child_centroids))
                )
            children.append(range(first_child, len(members)))
        return cls(np.array(centroids), children)

    def as_row(self) -> pa.Table:
        """Serialize the tree as a single row matching TREE_SCHEMA."""
        first_children, child_counts = np.array(
            [(children.start, len(children)) for children in self.children]
        ).T
        columns = {
            "centres": self.centres.ravel(),
            "first_children": first_children,
            "child_counts": child_counts,
        }
        return pa.table(
            {
                name: to_list_array(values, np.array([len(values)]))
                for name, values in columns.items()
            }
        )

    @classmethod
    def from_rows(cls, table: pa.Table) -> Iterator["KMeansTree"]:
        for row in zip(
            table["centres"], table["first_children"], table["child_counts"]
        ):
            centroids, first_children, child_counts = (
                cell.values.to_numpy() for cell in row
            )
            yield cls(
                centroids.reshape(len(first_children), -1),
                list(map(range, first_children, first_children + child_counts)),
            )

    def grafted(self, subtrees: Iterable[tuple[int, "KMeansTree"]]) -> "KMeansTree":
        """Return a new tree with the given leaves replaced by subtrees. Existing node ids are preserved."""
        centroids = [self.centres]
        children = list(self.children)
        for leaf, subtree in subtrees:
            offset = len(children) - 1
            children[leaf], *descendant_ranges = (
                range(child_ids.start + offset, child_ids.stop + offset)
                for child_ids in subtree.children
            )
            children.extend(descendant_ranges)
            centroids.append(subtree.centres[1:])
        return KMeansTree(np.vstack(centroids), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if children := self.children[node]:
                labels = _assign_clusters(points[indices], self.centres[children])
                stack.extend(
                    (children[label], indices[labels == label])
                    for label in np.unique(labels)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order. Each descent queues unexplored branches by distance to `query`."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            while children := self.children[node]:
                sq_distances = (
                    (self.centres[children.start : children.stop] - query) ** 2
                ).sum(axis=1)
                (_, node), *unexplored = sorted(zip(sq_distances.tolist(), children))
                for branch in unexplored:
                    heappush(queue, branch)
            yield node
