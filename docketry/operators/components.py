"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each pass merges
every node into the neighbour with the smallest hash. This removes a constant fraction of the nodes regardless
of graph diameter, so the number of passes is logarithmic and each is cheaper than the previous one.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from docketry.operators.joins import Lookup
from docketry.scratch import materialize

# Maximum number of edges a task holds in memory at once.
MAX_EDGES_PER_TASK = 1_000_000


def union_find(left: np.ndarray, right: np.ndarray, node_count: int) -> np.ndarray:
    """Return each node's root by vectorised union-find, merging each edge's larger root into its smaller one."""
    root = np.arange(node_count)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return root


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch.column(side) for side in (0, 1) for batch in batches]
    ).dictionary_encode()
    left, right = endpoints.indices.to_numpy().astype(np.int64).reshape(2, -1)
    nodes = endpoints.dictionary
    return pa.record_batch(
        [nodes, nodes.take(union_find(left, right, len(nodes)))],
        names=["node", "other"],
    )


def _contract_partition(
    batches: Iterable[pa.RecordBatch], task_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges in bounded chunks, yielding one edge from each node to its local root."""
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count > task_edges:
            yield _to_star_edges(chunk)
            chunk, edge_count = [], 0
    if edge_count:
        yield _to_star_edges(chunk)


def _contract_edges(edges: DataFrame, task_edges: int) -> DataFrame:
    node_type = edges.schema["node"].dataType.simpleString()
    return edges.mapInArrow(
        partial(_contract_partition, task_edges=task_edges),
        f"node {node_type}, other {node_type}",
    )


def _sparsify_edges(edges: DataFrame, task_edges: int) -> tuple[DataFrame, int]:
    """Materialize an equivalent graph without self-loops, duplicate edges or task-local cycles."""
    contracted = _contract_edges(edges, task_edges)
    canonical = contracted.filter("node != other").selectExpr(
        "least(node, other) node", "greatest(node, other) other"
    )
    materialized = materialize(canonical.distinct(), "edges")
    return materialized, materialized.count()


def _leaders(edges: DataFrame, seed: int) -> Lookup:
    """Map each node to its leader: the node with the smallest hash among itself and its neighbours."""
    min_endpoint_sql = (
        f"if(xxhash64({seed}, node) < xxhash64({seed}, other), node, other)"
    )
    candidates = edges.selectExpr(
        "explode(array(node, other)) AS end", f"{min_endpoint_sql} AS offer"
    )
    leaders = candidates.groupBy("end").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer))")
    )
    return Lookup(leaders.toDF("node", "leader"), ["node"])


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each node with an arbitrary member of its component, given edges as two columns of the same type.

    Returns node and component for each node that has a neighbour. The graph is contracted until the
    remaining edges fit in a single task.
    """
    edges, edge_count = _sparsify_edges(edges.toDF("node", "other"), task_edges)
    leaders_by_pass: list[Lookup] = []
    while edge_count > task_edges:
        leaders = _leaders(edges, seed=len(leaders_by_pass))
        partly_relabelled = leaders.join(edges, "inner").selectExpr(
            "other AS node", "leader AS other"
        )
        relabelled = leaders.join(partly_relabelled, "inner").selectExpr(
            "leader AS node", "other"
        )
        edges, edge_count = _sparsify_edges(relabelled, task_edges)
        leaders_by_pass.append(leaders)

    labels = _contract_edges(edges.coalesce(1), task_edges).toDF("node", "component")
    for leaders in reversed(leaders_by_pass):
        propagated = Lookup(labels.toDF("leader", "component"), ["leader"]).join(
            leaders.facts
        )
        labels = propagated.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def group_nodes(
    nodes: DataFrame, edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each distinct node, including isolated ones, with its component's smallest member and size."""
    labels = materialize(connected_components(edges, task_edges), "components")
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    connected_nodes = Lookup(component_stats, ["component"]).join(labels)
    return (
        nodes.toDF("node")
        .distinct()
        .join(connected_nodes, "node", "left")
        .selectExpr(
            "node", "coalesce(smallest, node) AS smallest", "coalesce(size, 1) AS size"
        )
    )
