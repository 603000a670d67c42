"""Connected components and chain resolution in O(log n) iterations."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from rowtide.functions.frames import union_by_name
from rowtide.operators.skew import lookup_join, get_max_rows_per_task
from rowtide.storage import materialize

# Pickle the mapInArrow function by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges that one task merges in memory: about 200 MB of NumPy arrays.
EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges``, which must have two BIGINT columns.

    Each component is labeled with its minimum node ID. Every iteration computes components within each partition.
    Nodes shared by several partitions link their local roots, forming a much smaller graph for the next iteration.
    """
    spark = edges.sparkSession
    edges = edges.toDF("a", "b")
    labels_by_level = []
    for level in count():
        edges = materialize(edges.distinct())
        edge_count = edges.count()
        if labels_by_level and edge_count <= get_max_rows_per_task(spark):
            break
        # Range partitioning co-locates a typical node's edges and spreads a high-degree node's over many tasks.
        endpoint_hashes = [xxhash64(lit(level), endpoint) for endpoint in ("a", "b")]
        num_partitions = max(
            spark.sparkContext.defaultParallelism, -(-edge_count // EDGES_PER_TASK)
        )
        local_labels = _merge_locally(
            edges.repartitionByRange(
                num_partitions, least(*endpoint_hashes), greatest(*endpoint_hashes)
            )
        )
        # A node has at most one root per task.
        roots = materialize(
            local_labels.groupBy("node").agg(collect_set("component").alias("roots"))
        )
        labels_by_level.append(
            roots.select("node", array_min("roots").alias("component"))
        )
        root_edges = roots.select(
            array_min("roots").alias("a"), explode("roots").alias("b")
        )
        edges = root_edges.where("a <> b")

    # The count above guarantees that the remaining edges fit in a single task.
    labels = _merge_locally(edges.repartition(1))
    for level_labels in reversed(labels_by_level):
        parent_labels = labels.toDF("component", "merged_into")
        joined = lookup_join(level_labels, materialize(parent_labels), ["component"])
        labels = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _merge_locally(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_compute_local_components, "node BIGINT, component BIGINT")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    yield pa.record_batch([nodes, nodes[parent]], names=["node", "component"])


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve ``(node, successor, label)`` links to their terminal nodes. The links must be acyclic.

    Returns each node's ``hops`` (nodes on the path, including both ends), the terminal node's ``label``, and
    ``dangling``: true if the terminal node references a missing successor. Other columns are preserved. Uses
    pointer jumping: each iteration doubles the distance covered and rewrites only unresolved nodes.
    """
    passthrough_cols = [
        name for name in links.columns if name not in ("successor", "label")
    ]
    active = materialize(
        links.withColumns({"hops": lit(1).cast("bigint"), "dangling": lit(False)})
    )
    resolved_dfs = []
    while True:
        all_nodes = union_by_name(active, *resolved_dfs)
        unresolved = active.where(col("successor").isNotNull())
        if unresolved.isEmpty():
            return all_nodes.drop("successor")
        resolved_dfs.append(active.where(col("successor").isNull()))
        successors = all_nodes.selectExpr(
            "node AS successor", "struct(successor, label, hops, dangling) AS ahead"
        )
        advanced = lookup_join(unresolved, successors, ["successor"]).selectExpr(
            *passthrough_cols,
            "ahead.successor",
            "IF(ahead IS NULL, label, ahead.label) AS label",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.dangling, true) AS dangling",
        )
        active = materialize(advanced)
