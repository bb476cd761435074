"""Distributed connected components for graphs too large for a single task.

Nodes are hash-partitioned. In each iteration, every partition merges its local edges and sends each
node's root (the smallest connected node found) to the partition that owns the node. It also sends
one query edge (``asking``) to the root's partition to discover any smaller root. A root therefore
receives one edge per partition rather than one per member, so a huge component causes no skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.tasks import Columns, choose_partition_count, apply_per_partition
from tickloom.workspace import checkpoint_dataframe

EDGES_PER_PARTITION = 500_000

_ITERATION_SCHEMA = "node long, root long, asking boolean, changed boolean"


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` holds the edges as ``(one, other)``. State is checkpointed between iterations, so
    losing an executor only requires recomputing the latest one.
    """
    state = checkpoint_dataframe(
        links.selectExpr(
            "greatest(one, other) AS node",
            "least(one, other) AS root",
            "false AS asking",
        )
    )
    num_partitions = choose_partition_count(
        links.sparkSession, state.count(), EDGES_PER_PARTITION
    )

    def run_iteration(state_df: DataFrame) -> DataFrame:
        partition_expr = f"pmod(hash(if(asking, root, node)), {num_partitions}) AS part"
        keyed_df = state_df.selectExpr(partition_expr, "node", "root", "asking")
        return apply_per_partition(
            [keyed_df], num_partitions, _merge_partition_edges, _ITERATION_SCHEMA
        )

    # The first iteration has no query edges yet, so run two before checking for convergence.
    state = checkpoint_dataframe(run_iteration(run_iteration(state)))
    while state.filter("changed").count():
        state = checkpoint_dataframe(run_iteration(state))
    return state.filter("NOT asking").select("node", "root").distinct()


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node connected to each."""
    nodes, edges = np.unique(np.concatenate((src, dst)), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def _merge_partition_edges(_: int, links: pa.Table) -> Iterator[Columns]:
    node, prev_root, is_query = (
        links[name].to_numpy() for name in ("node", "root", "asking")
    )
    nodes, roots = local_connected_components(node, prev_root)
    changed = not np.array_equal(roots[np.searchsorted(nodes, node)], prev_root)
    # Prefer a node owned by this partition for each query, so the response is routed back here.
    member_idx = np.flatnonzero(nodes != roots)
    member_idx = member_idx[
        np.argsort(~np.isin(nodes[member_idx], node[~is_query]), kind="stable")
    ]
    query_idx = member_idx[np.unique(roots[member_idx], return_index=True)[1]]
    output_idx = np.concatenate((member_idx, query_idx))
    yield {
        "node": nodes[output_idx],
        "root": roots[output_idx],
        "asking": np.arange(len(output_idx)) >= len(member_idx),
        "changed": np.full(len(output_idx), changed),
    }
