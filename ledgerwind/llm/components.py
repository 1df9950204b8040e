"""Distributed connected components by iterative graph contraction.

Each task finds the components within a bounded batch of edges and labels each one with one of its nodes.
When a node receives several labels, edges between those labels form the next, smaller graph. A node is emitted
once per batch regardless of its degree, so high-degree nodes do not cause key skew. Labels are chosen in a new
pseudo-random order at every iteration, which shrinks even a long path by a constant fraction each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.llm.workers import map_batches
from ledgerwind.runtime.scratch import Materializer

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node ID in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _contract_edges(edges: DataFrame, step: int) -> DataFrame:
    """Return each node's per-batch labels (``name``) and the label selected as its ``component``."""
    multiplier, inverse = (
        np.uint64(pow(_ODD_MULTIPLIER, power, 1 << 64)).view(np.int64)
        for power in (step, -step)
    )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            nodes, labels = find_local_components(
                *(column.to_numpy() * multiplier for column in batch.columns)
            )
            yield [nodes * inverse, labels * inverse, labels]

    node_window = Window.partitionBy("node").orderBy("priority")
    return map_batches(
        edges, label_batches, "node long, name long, priority long"
    ).select(
        "node",
        "name",
        F.first("name").over(node_window).alias("component"),
        (F.row_number().over(node_window) == 1).alias("followed"),
    )


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by a representative node.

    ``edges`` must have two non-null long columns. ``materializer`` writes each iteration to shared storage, so
    losing an executor only requires rerunning its active tasks.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        labeled = materializer(_contract_edges(edges, len(mappings) + 1))
        mappings.append(labeled.where("followed").select("node", "component"))
        edges = labeled.where(F.col("name") != F.col("component")).select(
            "name", "component"
        )

    resolved = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = resolved.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        resolved = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return resolved
