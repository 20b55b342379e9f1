"""Sampling segmentations without replacement, using A* search with Gumbel perturbations.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k gives an exact sample without
replacement (Kool, van Hoof and Welling, ICML 2019). The noise is sampled top-down (Maddison, Tarlow and Minka,
NIPS 2014): the priority of a hypothesis (a path prefix) is the maximum perturbed value of its completions. Because
this heuristic is exact, the search extends a popped hypothesis directly to the end of the text and enqueues the
alternative branches along that path, truncating their Gumbel values at the hypothesis's value.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from docketry.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    time_major_order,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_byte_buffer,
    bottom_k_per_group,
)
from docketry.llm.piece_vocabulary import PieceMatcher, PieceVocabulary

END = -1

# Branches this many nats along a path hold a fraction of the hypothesis's probability mass below float64 precision.
_HORIZON = 40.0
# With fewer active segments than this (e.g. one long run of a letter), processing them one by one beats vectorizing.
_MIN_WIDTH = 8
_STRETCH = 2048


def _golden_hash(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint64) * np.uint64(GOLDEN_GAMMA)


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mix64(seeds) >> 12).view(np.int64) + 0.5) * 2.0**-52


def _gumbel(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform(seeds)))


def _derive_seeds(seeds: np.ndarray, keys: np.ndarray | int) -> np.ndarray:
    return mix64(seeds ^ np.asarray(keys).astype(np.uint64))


class Lattice:
    """The segmentation lattice for a batch of segments. Nodes are byte positions; each node's edges are contiguous.

    A backward pass converts piece scores into `log_chance`, each edge's exact transition log-probability.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        vocabulary: PieceVocabulary,
        matcher: PieceMatcher,
        alpha: float,
    ):
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        matches = list(matcher.matches(data, is_boundary))
        degrees = np.zeros(len(data), np.int64)
        for _, starts, _ in matches:
            degrees[starts] += 1
        unmatched_nodes = np.flatnonzero(degrees == 0)
        degrees[unmatched_nodes] = 1
        matches.append((1, unmatched_nodes, vocabulary.byte_ids[data[unmatched_nodes]]))

        self.first_edge = lengths_to_offsets(degrees)
        self.piece, self.target = np.empty(self.first_edge[-1], np.int32), np.empty(
            self.first_edge[-1], np.int64
        )
        next_slot = self.first_edge.copy()
        node_ids = np.where(is_boundary, END, np.arange(len(is_boundary)))
        for length, starts, pieces in reversed(matches):
            edges = next_slot[starts]
            next_slot[starts], self.piece[edges], self.target[edges] = (
                edges + 1,
                pieces,
                node_ids[starts + length],
            )

        self.log_chance = (alpha * vocabulary.log_probabilities).take(self.piece)
        backward_scores = np.zeros(len(data) + 1)
        reverse_order, steps = time_major_order(np.diff(offsets)[::-1])
        batched_steps = steps[steps[:, 1] - steps[:, 0] >= _MIN_WIDTH]
        *node_batches, remaining_nodes = np.split(
            len(data) - 1 - reverse_order, batched_steps[:, 1]
        )
        for nodes in node_batches:
            counts = degrees[nodes]
            edges = concat_ranges(self.first_edge[nodes], counts)
            bounds = lengths_to_offsets(counts)[:-1]
            scores = self.log_chance[edges] + backward_scores[self.target[edges]]
            best = np.maximum.reduceat(scores, bounds)
            backward_scores[nodes] = best + np.log(
                np.add.reduceat(np.exp(scores - np.repeat(best, counts)), bounds)
            )
        for node in remaining_nodes:
            edges = slice(self.first_edge[node], self.first_edge[node + 1])
            backward_scores[node] = np.logaddexp.reduce(
                self.log_chance[edges] + backward_scores[self.target[edges]]
            )
        self.log_chance += backward_scores[self.target] - np.repeat(
            backward_scores[:-1], degrees
        )
        self._chance = np.exp(self.log_chance)
        self._chance[self.first_edge[1:] - 1] = np.inf

    def _choose(self, nodes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge for each node using its seed."""
        edges = self.first_edge[nodes]
        residual = _uniform(seeds + _golden_hash(nodes)) - self._chance[edges]
        pending = np.flatnonzero(residual > 0)
        while len(pending):
            edges[pending] += 1
            residual[pending] -= self._chance[edges[pending]]
            pending = pending[residual[pending] > 0]
        return edges

    def _walk_alone(self, node: int, seed: np.uint64) -> Iterator[int]:
        """Yield a single path's edges, sampling a block of nodes at a time and following the path through it."""
        while node != END:
            block = range(node, min(node + _STRETCH, len(self.first_edge) - 1))
            edges = self._choose(np.arange(block.start, block.stop), seed)
            transitions = list(zip(edges.tolist(), self.target[edges].tolist()))
            while node in block:
                edge, node = transitions[node - block.start]
                yield edge

    def walk(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its segment. Returns the edges of all paths and their offsets.

        Each random draw depends only on the seed and the byte offset within the path, not on the segment's position.
        """
        lengths = np.zeros(len(nodes), np.int64)
        steps = []
        path_ids, seeds = np.arange(len(nodes)), seeds - _golden_hash(nodes - 1)
        while len(active := np.flatnonzero(nodes != END)) >= _MIN_WIDTH:
            path_ids, seeds = path_ids[active], seeds[active]
            edges = self._choose(nodes[active], seeds)
            steps.append((path_ids, edges))
            lengths[path_ids], nodes = len(steps), self.target[edges]
        suffixes = [
            np.fromiter(self._walk_alone(int(nodes[i]), seeds[i]), np.int64)
            for i in active
        ]
        lengths[path_ids[active]] += np.fromiter(map(len, suffixes), np.int64)

        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int64)
        for step, (step_path_ids, edges) in enumerate(steps):
            paths[offsets[step_path_ids] + step] = edges
        for path_id, suffix in zip(path_ids[active], suffixes):
            paths[offsets[path_id] + len(steps) : offsets[path_id + 1]] = suffix
        return paths, offsets

    def alternatives(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the other edges leaving the same source nodes, as (indices into `edges`, sibling edges)."""
        nodes = np.searchsorted(self.first_edge, edges, "right") - 1
        degrees = self.first_edge[nodes + 1] - self.first_edge[nodes]
        parent_indices = lengths_to_parent_indices(degrees)
        siblings = concat_ranges(self.first_edge[nodes], degrees)
        is_alternative = siblings != edges[parent_indices]
        return parent_indices[is_alternative], siblings[is_alternative]


@dataclass(order=True)
class _Hypothesis:
    """A path prefix ending at `node` in `segment`, ordered so a min-heap pops the highest perturbed value first."""

    negated_value: float
    log_probability: float = field(compare=False)
    edges: np.ndarray = field(compare=False)
    segment: int = field(compare=False)
    node: int = field(compare=False)


class SegmentationSample(NamedTuple):
    """One sampled segmentation for each text in `rows`, with all pieces concatenated into a flat array."""

    rows: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    log_probabilities: np.ndarray


class GumbelSearch:
    """Batched search with one priority queue per text. A text's samples depend only on the text and its seed.

    Texts are split into segments at boundaries that no piece crosses, and identical segments share a sublattice.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
        vocabulary: PieceVocabulary,
        matcher: PieceMatcher,
        alpha: float,
    ):
        boundaries = matcher.cuts(data, offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct_data, distinct_offsets = to_byte_buffer(segments.dictionary)
        self._lattice = Lattice(
            distinct_data, distinct_offsets, vocabulary, matcher, alpha
        )
        self._entries = np.append(distinct_offsets[segments.indices.to_numpy()], END)
        self._first_segments = np.searchsorted(boundaries, offsets)
        self._seeds = seeds
        empty_path = np.zeros(0, np.int64)
        self._queues = [
            [_Hypothesis(-value, 0.0, empty_path, segment, self._entries[segment])]
            for value, segment in zip(
                _gumbel(seeds).tolist(), self._first_segments.tolist()
            )
        ]

    def draws(self, num_samples: int) -> Iterator[SegmentationSample]:
        """Yield up to `num_samples` rounds of one sample per text, skipping texts whose segmentations are exhausted."""
        for rank in range(1, num_samples + 1):
            rows = np.flatnonzero([bool(queue) for queue in self._queues])
            if len(rows):
                yield self._complete(
                    rows, _derive_seeds(self._seeds[rows], rank), num_samples + 1 - rank
                )

    def log_inclusion(self, sample: SegmentationSample) -> np.ndarray:
        """Return each segmentation's log-probability of outranking the best unsampled one. Call after the last draw."""
        thresholds = np.array(
            [-queue[0].negated_value if queue else -np.inf for queue in self._queues]
        )
        margins = sample.log_probabilities - thresholds[sample.rows]
        return np.where(
            margins < -_HORIZON,
            margins,
            np.log(-np.expm1(-np.exp(margins.clip(-_HORIZON, _HORIZON)))),
        )

    def _complete(
        self, rows: np.ndarray, seeds: np.ndarray, top_k: int
    ) -> SegmentationSample:
        """Pop each text's best hypothesis, sample a suffix to complete it, and enqueue the suffix's best branches."""
        popped = [heappop(self._queues[row]) for row in rows]
        start_segments = np.array([hypothesis.segment for hypothesis in popped])
        counts = self._first_segments[rows + 1] - start_segments
        segments = concat_ranges(start_segments, counts)
        row_offsets = lengths_to_offsets(counts)
        nodes = self._entries[segments]
        nodes[row_offsets[:-1][counts > 0]] = np.array(
            [hypothesis.node for hypothesis in popped]
        )[counts > 0]
        suffixes, segment_bounds = self._lattice.walk(
            nodes, _derive_seeds(np.repeat(seeds, counts), concat_ranges(0, counts))
        )
        bounds = segment_bounds[row_offsets]

        # A path's log-probability before any suffix step is its base score minus the cumulative cost up to that step.
        cum_costs = np.append(0, np.cumsum(np.abs(self._lattice.log_chance[suffixes])))
        base_scores = (
            np.array([hypothesis.log_probability for hypothesis in popped])
            + cum_costs[bounds[:-1]]
        )
        negated_upper_bounds = np.array(
            [hypothesis.negated_value for hypothesis in popped]
        )
        path_ids, steps, edges, log_probs, values = self._best_branches(
            suffixes, bounds, cum_costs, base_scores, seeds, top_k
        )
        targets = zip(
            segments[np.searchsorted(segment_bounds, steps, "right") - 1],
            self._lattice.target[edges],
        )
        priorities = np.logaddexp(negated_upper_bounds[path_ids], -values)
        for path_id, step, edge, priority, log_prob, target in zip(
            path_ids, steps, edges, priorities, log_probs, targets
        ):
            path = np.concatenate(
                [popped[path_id].edges, suffixes[bounds[path_id] : step], [edge]]
            )
            heappush(
                self._queues[rows[path_id]],
                _Hypothesis(priority, log_prob, path, *target),
            )

        prefixes = [hypothesis.edges for hypothesis in popped]
        paths = np.concatenate(
            [
                part
                for pair in zip(prefixes, np.split(suffixes, bounds[1:-1]))
                for part in pair
            ]
        )
        lengths = np.diff(bounds) + [len(prefix) for prefix in prefixes]
        return SegmentationSample(
            rows,
            self._lattice.piece[paths],
            lengths,
            base_scores - cum_costs[bounds[1:]],
        )

    def _best_branches(
        self,
        suffixes: np.ndarray,
        bounds: np.ndarray,
        cum_costs: np.ndarray,
        base_scores: np.ndarray,
        seeds: np.ndarray,
        top_k: int,
    ) -> tuple[np.ndarray, ...]:
        """Perturb each suffix's branches and keep the `top_k` best, since no more can ever be popped.

        Returns each branch's path index, branching step, edge, log-probability and perturbed value.
        """
        step_counts = (
            np.minimum(
                np.searchsorted(cum_costs, cum_costs[bounds[:-1]] + _HORIZON),
                bounds[1:],
            )
            - bounds[:-1]
        )
        steps = concat_ranges(bounds[:-1], step_counts)
        branch_points, edges = self._lattice.alternatives(suffixes[steps])
        path_ids, steps = (
            lengths_to_parent_indices(step_counts)[branch_points],
            steps[branch_points],
        )
        log_probs = (
            base_scores[path_ids] - cum_costs[steps] + self._lattice.log_chance[edges]
        )
        branch_keys = (steps - bounds[path_ids] + 1) << 32 | self._lattice.piece[edges]
        values = log_probs + _gumbel(_derive_seeds(seeds[path_ids], branch_keys))
        top_indices = bottom_k_per_group(path_ids, [-values], top_k)
        return tuple(
            column[top_indices]
            for column in (path_ids, steps, edges, log_probs, values)
        )
