"""Connected components for graphs of any size with long node IDs.

Each task first contracts its local edges into stars, in batches of bounded size. Alternating
large-star and small-star steps (Kiveris et al., 2014) then merge components that span tasks, in a
number of iterations that is logarithmic in the component size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnscope.operators.skew import join_lookup
from learnscope.sources.storage import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def contract_edges(
    edge_arrays: Iterable[np.ndarray], batch_size: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Contract (2, n) endpoint arrays into ``EDGE_SCHEMA`` batches, preserving connectivity."""
    buffer: list[np.ndarray] = []
    num_buffered = 0
    for endpoints in edge_arrays:
        for start in range(0, endpoints.shape[1], batch_size):
            buffer.append(endpoints[:, start : start + batch_size])
            num_buffered += buffer[-1].shape[1]
            if num_buffered >= batch_size:
                yield _build_star_edges(np.hstack(buffer))
                buffer, num_buffered = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Input and output both use ``EDGE_SCHEMA``. Roots do not get a row of their own.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = (np.array([batch["node"], batch["root"]]) for batch in batches)
        return contract_edges(edge_arrays, links_per_task)

    while True:
        edges = materialize(edges)
        num_partitions = edges.count() // links_per_task + 1
        edges = materialize(
            edges.coalesce(num_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _are_disjoint_stars(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )


def _are_disjoint_stars(edges: DataFrame) -> bool:
    node_roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, roots, is_root)"
    )
    role_counts = node_roles.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("parts")
    )
    return role_counts.where("parts > 1").count() == 0


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least")
    return join_lookup(edges, materialize(min_neighbours), [join_key], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node_expr = "IF(root = least, node, root) AS node"
    return (
        _with_min_neighbour(edges, "node")
        .selectExpr(node_expr, "least AS root")
        .distinct()
    )
