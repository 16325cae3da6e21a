"""Distributed connected components for graphs that may not fit on one machine.

Each iteration merges every node into the neighbour with the lowest hash, which shrinks the graph
by a constant factor (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions", 2018). Iterations aggregate and join materialised tables, so Spark can split the
edges of a high-degree node across tasks and only recomputes one step if an executor is lost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.llm import tasks
from gridshade.llm.tasks import Batches


def connected_components(edges: DataFrame, max_local_edges: int = 500_000) -> DataFrame:
    """Return each `node` in either column of `edges` with its `component` (smallest reachable node).

    Nodes that only have self-loops are excluded.

    Args:
        max_local_edges: edge count at or below which the graph is solved in a single task.
    """
    return _compute_components(edges.toDF("a", "b"), max_local_edges, 0)


def _compute_components(
    edges: DataFrame, max_local_edges: int, depth: int
) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = tasks.write_down(ordered.filter("a < b").distinct(), "edges")
    if edges.count() <= max_local_edges:
        components = tasks.map_batches(
            edges.coalesce(1), _compute_local_components, "node long, component long"
        )
        return tasks.write_down(components, "components")

    def hash_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(depth), node_col).alias("lot"),
            F.col(node_col).alias("node"),
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    node_mapping = tasks.write_down(
        symmetric_edges.groupBy(F.col("a").alias("node")).agg(
            F.min(F.least(hash_priority("a"), hash_priority("b")))["node"].alias("into")
        ),
        "merged-nodes",
    )
    contracted = (
        edges.join(node_mapping.toDF("a", "new_a"), "a")
        .join(node_mapping.toDF("b", "new_b"), "b")
        .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )
    parent_labels = _compute_components(contracted, max_local_edges, depth + 1).toDF(
        "into", "label"
    )
    label = F.coalesce("label", "into").alias("label")
    labelled = tasks.write_down(
        node_mapping.join(parent_labels, "into", "left").select("node", label), "labels"
    )
    min_nodes = tasks.write_down(
        labelled.groupBy("label").agg(F.min("node").alias("component")),
        "smallest-nodes",
    )
    return tasks.write_down(
        labelled.join(min_nodes, "label").drop("label"), "components"
    )


def _compute_local_components(batches: Batches) -> Batches:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
