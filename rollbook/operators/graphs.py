"""Graph traversal to any depth in O(log depth) iterations.

Each iteration is materialized to shared scratch storage, which keeps query plans short and limits
recomputation after an executor failure to the current iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.storage.scratch import materialize_and_sum, materialize_and_check_any

# Number of Arrow batches a task holds in memory at a time (about a million edges).
_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 1_000_000


def ancestors(parents: DataFrame) -> DataFrame:
    """Return the transitive closure of `parents` as (node, ancestor, depth) rows.

    `parents` must have one `parent` per `node`. Each iteration doubles the depth covered.
    Traversal of a cycle stops before revisiting a node.
    """
    max_depth = 1
    paths = parents.filter("node != parent").selectExpr(
        "node", "parent AS ancestor", "1 AS depth"
    )
    has_frontier = True
    while has_frontier:
        frontier = paths.filter(F.col("depth") == max_depth).selectExpr(
            "node", "ancestor AS via"
        )
        next_hops = paths.selectExpr(
            "node AS via", "ancestor", f"depth + {max_depth} AS depth"
        )
        new_paths = (
            lookup_join(frontier, next_hops, ["via"])
            .filter("node != ancestor")
            .drop("via")
        )
        max_depth *= 2
        paths, has_frontier = materialize_and_check_any(
            paths.unionByName(new_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("depth").alias("depth")),
            "ancestors",
            f"depth = {max_depth}",
        )
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (columns a and b) with a representative node as its `component`.

    In each iteration, every task contracts its local edges. A node assigned different roots by
    different tasks links those roots, and only these edges carry over to the next iteration.
    Adjacency lists are never collected, so node degree is unbounded. The partition count shrinks
    with the edge count, because thinly distributed edges barely contract.
    """
    label_history = []
    while True:
        seed = len(label_history)
        roots = (
            _find_local_roots(edges, seed)
            .groupBy("node")
            .agg(
                F.expr(f"min_by(root, xxhash64({seed}, root)) AS component"),
                F.collect_set("root").alias("roots"),
            )
        )
        roots, num_remaining_edges = materialize_and_sum(
            roots, "components", "size(roots) - 1"
        )
        label_history.append(roots.drop("roots"))
        if not num_remaining_edges:
            break
        edges = roots.selectExpr("component AS a", "explode(roots) AS b").filter(
            "a != b"
        )
        edges = edges.repartition(1 + num_remaining_edges // _EDGES_PER_TASK)

    components = label_history.pop()
    for labels in reversed(label_history):
        merges = components.selectExpr("node AS component", "component AS merged_into")
        components = lookup_join(labels, merges, ["component"], "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components


def label_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node in their connected component.

    `edges` is a 2 x n array of node indices.
    """
    root = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    return root


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, root) per chunk of edges; the root is the connected node with the lowest hash.

    Reseeding the hash in each iteration shrinks even long chains by a constant factor. Sorting
    keeps the chunks, and therefore the result, deterministic across task retries.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            a, b, *hashes = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, first_idx, edge_idx = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            hash_order = np.argsort(np.concatenate(hashes)[first_idx], kind="stable")
            nodes = nodes[hash_order]
            edge_idx = np.argsort(hash_order)[edge_idx].reshape(2, -1)
            root = label_components(len(nodes), edge_idx)
            yield pa.RecordBatch.from_pydict({"node": nodes, "root": nodes[root]})

    hashed = edges.sortWithinPartitions("a", "b").selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    return hashed.mapInArrow(contract_edges, "node bigint, root bigint")
