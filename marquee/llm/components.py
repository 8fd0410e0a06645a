"""Distributed connected components for graphs too large for a single task.

Nodes are hash-partitioned. In each iteration, a partition computes components from its nodes' edges and rewrites the
edges: each node points to its local root (the component's smallest node in the same partition), and only local roots
point to the global root. This avoids skew on a single node in very large components (Park et al., "Partition Aware
Connected Component Computation in Distributed Systems", ICDM 2016). The distance an edge spans doubles each iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import coalesce_batches, values
from marquee.llm.words import mix64
from marquee.operators.joins import skew_safe_join
from marquee.operators.staging import (
    materialise_with_count,
    materialise_with_metrics,
    parallelism,
)

LINKS_PER_PART = 500_000
_RELABELLED_EDGES_SCHEMA = "node long, parent long, node_part int, parent_part int, root long, own boolean, changed boolean"


def label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node in its component. Runs in memory within a task."""
    labels = np.arange(count)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component``, the smallest id reachable from it.

    ``links`` is an edge list with two integer columns. Self-loops and edges with a null endpoint are ignored.
    """
    edges = links.toDF("node", "parent").selectExpr(
        "bigint(node) AS node", "bigint(parent) AS parent"
    )
    edges, num_edges = materialise_with_count(edges.where("node != parent"))
    if not num_edges:
        return edges.toDF("id", "component")
    num_partitions = max(
        parallelism(links.sparkSession), math.ceil(num_edges / LINKS_PER_PART)
    )

    def merge_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, LINKS_PER_PART):
            yield from _rewrite(table, num_partitions, -1).to_batches()

    def merge_partition(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _rewrite(table, num_partitions, key[0].as_py())

    edges = edges.coalesce(num_partitions).mapInArrow(
        merge_map_side, _RELABELLED_EDGES_SCHEMA
    )
    partition_id = F.explode(
        F.array_distinct(F.array("node_part", "parent_part"))
    ).alias("part")
    while True:
        partitioned = edges.select("node", "parent", partition_id).repartitionById(
            num_partitions, "part"
        )
        merged = partitioned.groupBy("part").applyInArrow(
            merge_partition, _RELABELLED_EDGES_SCHEMA
        )
        edges, metrics = materialise_with_metrics(merged, changed=F.bool_or("changed"))
        if not metrics["changed"]:
            return edges.where("own").select(
                F.col("node").alias("id"), F.col("root").alias("component")
            )


def propagate_min_label(
    nodes: DataFrame, components: DataFrame, label: str
) -> DataFrame:
    """Replace the ``label`` of each node (keyed by ``id``) with the minimum non-null label in its component."""
    labelled = nodes.select("id", label).join(components, "id")
    component_labels = labelled.groupBy("component").agg(F.min(label).alias("least"))
    node_labels = skew_safe_join(components, component_labels, ["component"]).select(
        "id", "least"
    )
    return (
        nodes.join(node_labels, "id", "left")
        .withColumn(label, F.coalesce("least", label))
        .drop("least")
    )


def _rewrite(edges: pa.Table, num_partitions: int, current_partition: int) -> pa.Table:
    """Emit one parent edge per node, with roots pointing to themselves. ``changed`` flags nodes that had another parent."""
    nodes, inverse = np.unique(
        np.concatenate([values(edges, "node"), values(edges, "parent")]),
        return_inverse=True,
    )
    child, old_parent = np.split(inverse, 2)
    root = label_components(len(nodes), child, old_parent)
    partition = (mix64(nodes) % np.uint64(num_partitions)).astype(np.int32)
    _, local_roots, group_ids = np.unique(
        root * num_partitions + partition, return_index=True, return_inverse=True
    )
    parent = local_roots[group_ids]
    parent[local_roots] = root[local_roots]
    changed = np.zeros(len(nodes), bool)
    changed[child[(parent[child] != old_parent) & (child != old_parent)]] = True
    return pa.table(
        {
            "node": nodes,
            "parent": nodes[parent],
            "node_part": partition,
            "parent_part": partition[parent],
            "root": nodes[root],
            "own": partition == current_partition,
            "changed": changed,
        }
    )
