"""Approximate nearest neighbours by Euclidean distance, at a recall that is measured and not assumed.

The tree has a bounded size and travels to the tasks. The vectors stay distributed by leaf, and queries are sent to the
leaves that they visit. Frames have an integer `vec_id` and an array `embedding`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, desc, lit, xxhash64

from docketry.llm.arrays import MEGABYTE, find_runs, bottom_k_per_group
from docketry.llm.frames import Batches, bounded_sample, in_sample_fraction
from docketry.llm.kmeans_tree import TREE_SCHEMA, KMeansTree
from docketry.operators.dedup import top_n_per_key
from docketry.reporting import log
from docketry.scratch import materialize
from docketry.sources.frames import create_small_df

CELL_ROWS = 4096

_DISTANCES_PER_BATCH = 1 << 20
_MAX_BUFFERED_HITS = 250_000
_MIN_LEAF_SAMPLES = 8
_EXPANSION_FACTOR = 1.1
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, leaf BIGINT"


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """One row per id, with its least vector among those that are finite, free of nulls and not zero."""
    sound = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {sound}"
    )
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return (
        rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )


def _collect_batch(rows: DataFrame) -> pa.RecordBatch | None:
    return next(filter(len, rows.toArrow().combine_chunks().to_batches()), None)


def _assign_leaves(vectors: DataFrame, tree: KMeansTree) -> DataFrame:
    def place(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("leaf", tree.leaves_of(_to_matrix(batch)))
            for batch in filter(len, batches)
        )

    return vectors.mapInArrow(place, f"{vectors.schema.toDDL()}, leaf BIGINT")


def _expand_leaves(
    tree: KMeansTree, sample: DataFrame, branching: int, task_rows: int
) -> KMeansTree:
    """Give each leaf a subtree, which a task fits on up to `task_rows` of the sampled vectors that fall into it."""

    def fit_subtree(members: pa.Table) -> pa.Table:
        (rows,) = members.sort_by("rank").combine_chunks().to_batches()
        subtree = KMeansTree.fit(_to_matrix(rows), _MIN_LEAF_SAMPLES, branching)
        return subtree.as_row().append_column("leaf", members["leaf"][:1])

    members = top_n_per_key(
        _assign_leaves(sample, tree), ["leaf"], [xxhash64("vec_id")], task_rows, "rank"
    )
    fitted = (
        members.groupBy("leaf")
        .applyInArrow(fit_subtree, f"{TREE_SCHEMA}, leaf BIGINT")
        .toArrow()
        .sort_by("leaf")
    )
    return tree.grafted(zip(fitted["leaf"].to_pylist(), KMeansTree.from_rows(fitted)))


def _find_nearest(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Hits that include each query's k nearest candidates.

    A matrix product shortlists them, with room for its rounding, and the shortlist is measured exactly.
    """
    points = _to_matrix(candidates)
    ids = candidates["vec_id"].to_numpy()
    norms = (points**2).sum(axis=1)
    block_rows, pairs_at_once = (
        max(_DISTANCES_PER_BATCH // size, 1) for size in points.shape
    )
    for start in range(0, len(queries), block_rows):
        block = queries[start : start + block_rows]
        probes = _to_matrix(block)
        query_ids = block["vec_id"].to_numpy()
        others = query_ids[:, None] != ids
        rough = np.where(others, norms - 2 * probes @ points.T, np.inf)
        last = min(k, len(ids)) - 1
        reach = np.partition(rough, last, axis=1)[:, last] + 1e-11 * (
            norms.max() + (probes**2).sum(axis=1)
        )
        shortlist = np.argwhere(others & (rough <= reach[:, None]))
        for first in range(0, len(shortlist), pairs_at_once):
            asked, found = shortlist[first : first + pairs_at_once].T
            scores = np.sqrt(((probes[asked] - points[found]) ** 2).sum(axis=1))
            leaves = candidates["leaf"].to_numpy()[found]
            yield pa.record_batch(
                {
                    "query_id": query_ids[asked],
                    "vec_id": ids[found],
                    "score": scores,
                    "leaf": leaves,
                }
            )


def _local_top_k(hits: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Cut hits down to k per query, a bounded number at a time."""

    def best(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(held)
        queries, *order = (
            rows[name].to_numpy() for name in ("query_id", "score", "vec_id")
        )
        return rows.take(bottom_k_per_group(queries, order, k))

    held, count = [], 0
    for batch in hits:
        held.append(batch)
        count += len(batch)
        if count >= _MAX_BUFFERED_HITS:
            yield best(held)
            held, count = [], 0
    if held:
        yield best(held)


def _search_cells(batches: Batches, k: int) -> Iterator[pa.RecordBatch]:
    """Hold one cell's vectors and stream its queries past them. Rows come by cell, the queries last."""
    held_cell, held = None, []
    for batch in batches:
        leaf, cell, is_query = (
            batch[name].to_numpy(False) for name in ("leaf", "cell", "is_query")
        )
        for start, size in zip(*find_runs(leaf, cell, is_query)):
            if held_cell != (leaf[start], cell[start]):
                held_cell, held = (leaf[start], cell[start]), []
            if not is_query[start]:
                held.append(batch.slice(start, size))
            elif held:
                yield from _find_nearest(
                    batch.slice(start, size), pa.concat_batches(held), k
                )


def _plan_visits(
    batches: Batches, tree: KMeansTree, leaf_sizes: dict[int, int], visits: int, k: int
) -> Iterator[pa.RecordBatch]:
    def leaves_for(query: np.ndarray) -> Iterator[int]:
        seen = 0
        for visit, leaf in enumerate(tree.best_bins(query), start=1):
            yield leaf
            seen += leaf_sizes.get(leaf, 0)
            if visit >= visits and seen > k:
                return

    for batch in batches:
        step = max(_MAX_BUFFERED_HITS // visits, 1)
        for block in (
            batch[start : start + step] for start in range(0, len(batch), step)
        ):
            yield block.append_column(
                "leaves",
                pa.array([list(leaves_for(query)) for query in _to_matrix(block)]),
            )


def _count_required_visits(
    tree: KMeansTree, query: np.ndarray, leaves: list[int]
) -> list[int]:
    """At which visit a query reaches each of some leaves."""
    reached = (
        (leaf, visit)
        for visit, leaf in enumerate(tree.best_bins(query), start=1)
        if leaf in leaves
    )
    visit_of = dict(islice(reached, len(set(leaves))))
    return [visit_of[leaf] for leaf in leaves]


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(hits, ["query_id"], ["score", "vec_id"], k, "rank")


@dataclass(frozen=True)
class NeighbourIndex:
    """A tree, the stored `entries` with the leaf of each vector, and how many each leaf holds."""

    tree: KMeansTree
    entries: DataFrame
    leaf_sizes: dict[int, int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        leaf_size: int = 512,
        branching: int = 16,
        sample_size: int = 32_768,
        deep_sample_bytes: int = 256 * MEGABYTE,
    ) -> "NeighbourIndex":
        """Fit the tree on samples, chosen by a hash of the id, and index every vector.

        The top of the tree is fitted on at most `sample_size` vectors. If those are too few to get leaves down to
        `leaf_size`, tasks fit the levels below on a second sample of up to about `deep_sample_bytes`. A tree has fewer
        than two centres per sampled vector, which bounds its size.

        Vectors that are null, empty or zero, hold a null or non-finite component, lack an id or don't have the
        commonest length take no part, here or as queries. A repeated id counts once, with its least vector.
        """
        usable = materialize(_clean_vectors(vectors), "vectors")
        lengths = usable.groupBy(F.size("embedding").alias("length")).count()
        dimension, row_count = lengths.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        usable = usable.filter(F.size("embedding") == dimension)
        sample = _collect_batch(bounded_sample(usable, sample_size, "vec_id"))
        points = _to_matrix(sample) if sample else np.zeros((1, dimension))
        leaf_samples = leaf_size * len(points) / max(row_count, 1)
        tree = KMeansTree.fit(points, max(leaf_samples, _MIN_LEAF_SAMPLES), branching)
        deep_rows = min(
            row_count * _MIN_LEAF_SAMPLES / leaf_size,
            deep_sample_bytes / points[0].nbytes,
            row_count,
        )
        if deep_rows > len(points):
            drawn = in_sample_fraction(
                xxhash64(lit("deep"), "vec_id"), deep_rows / row_count
            )
            tree = _expand_leaves(tree, usable.filter(drawn), branching, sample_size)
        return cls._over(tree, materialize(_assign_leaves(usable, tree), "index"))

    @classmethod
    def _over(cls, tree: KMeansTree, entries: DataFrame) -> "NeighbourIndex":
        return cls(tree, entries, dict(entries.groupBy("leaf").count().collect()))

    def findable(self, k: int) -> "NeighbourIndex":
        """The part of the index that a search for k neighbours can return.

        Equal vectors tie, so only their k + 1 smallest ids matter, one of which may be the query's own.
        """
        firsts = top_n_per_key(
            self.entries, ["embedding"], ["vec_id"], k + 1, "copy_no"
        ).drop("copy_no")
        return self._over(self.tree, materialize(firsts, "findable"))

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).filter(
            F.size("embedding") == self.tree.centres.shape[1]
        )

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float, trials: int = 400
    ) -> tuple[int, float]:
        """Widen the number of leaf visits until `target_recall` is reached. Returns the visits and their recall.

        Recall is measured for up to `trials` of the queries, against brute force over all indexed vectors.
        """
        sample = _collect_batch(
            bounded_sample(self._queries(queries), trials, "vec_id")
        )
        if not sample:
            return 1, 1.0

        def brute_force(batches: Batches) -> Iterator[pa.RecordBatch]:
            return _local_top_k(
                (
                    hits
                    for batch in filter(len, batches)
                    for hits in _find_nearest(sample, batch, k)
                ),
                k,
            )

        truth = (
            _rank_hits(self.entries.mapInArrow(brute_force, _HITS_SCHEMA), k)
            .groupBy("query_id")
            .agg(collect_list("leaf"))
        )
        true_leaves, needed = dict(truth.collect()), []
        for query_id, query in zip(sample["vec_id"].to_pylist(), _to_matrix(sample)):
            needed.extend(
                _count_required_visits(self.tree, query, true_leaves.get(query_id, []))
            )
        visits, needed = 1, np.array(needed or [1])
        while (recall := float(np.mean(needed <= visits))) < min(target_recall, 1):
            visits = ceil(visits * _EXPANSION_FACTOR)
        log.info(
            "%d visits among %d leaves give a recall of %.3f",
            visits,
            len(self.leaf_sizes),
            recall,
        )
        return visits, recall

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        target_recall: float = 0.95,
        cell_rows: int = CELL_ROWS,
    ) -> DataFrame:
        """query_id, rank from 1, vec_id and `score`, the exact distance, for the k nearest found of each query.

        A query never finds its own id, and ties go to the smaller id. It visits more leaves than calibrated if those
        hold fewer than k others. A leaf is dealt into cells of about `cell_rows`, so no task holds more than that. If
        a leaf is that crowded, copies that cannot be found are left out first, which changes no result.
        """
        index = (
            self.findable(k)
            if max(self.leaf_sizes.values(), default=0) > cell_rows
            else self
        )
        visits, _ = index.calibrate(queries, k, target_recall)
        return index._visit(self._queries(queries), visits, k, cell_rows)

    def _visit(
        self, asking: DataFrame, visits: int, k: int, cell_rows: int
    ) -> DataFrame:
        cell_counts = [
            (leaf, ceil(size / cell_rows)) for leaf, size in self.leaf_sizes.items()
        ]
        cells = broadcast(
            create_small_df(
                asking.sparkSession, cell_counts, "leaf BIGINT, cells BIGINT"
            )
        )
        plan = partial(
            _plan_visits, tree=self.tree, leaf_sizes=self.leaf_sizes, visits=visits, k=k
        )
        probes = (
            asking.mapInArrow(plan, f"{asking.schema.toDDL()}, leaves ARRAY<BIGINT>")
            .selectExpr("vec_id", "embedding", "explode(leaves) AS leaf")
            .join(cells, "leaf")
            .selectExpr(
                "leaf",
                "explode(sequence(0, cells - 1)) AS cell",
                "true AS is_query",
                "vec_id",
                "embedding",
            )
        )
        stored = self.entries.join(cells, "leaf").selectExpr(
            "leaf",
            "pmod(xxhash64(vec_id), cells) AS cell",
            "false AS is_query",
            "vec_id",
            "embedding",
        )
        met = (
            stored.union(probes)
            .repartition("leaf", "cell")
            .sortWithinPartitions("leaf", "cell", "is_query")
        )
        hits = met.mapInArrow(
            lambda batches: _local_top_k(_search_cells(batches, k), k), _HITS_SCHEMA
        )
        return _rank_hits(hits, k).select("query_id", "rank", "vec_id", "score")
