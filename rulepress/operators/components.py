"""Find connected components by iterative graph contraction.

Each task contracts the components in its own partition of the edges. The remaining edges connect
components across partitions and form a much smaller graph, which is contracted recursively until
no edges remain. The number of passes is logarithmic in the graph's size rather than proportional
to its diameter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    xxhash64,
)

from rulepress.operators.joins import lookup_join
from rulepress.storage.scratch import checkpoint, run_with_metrics, stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000


def connected_groups(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each node to its connected component, returning ``(id, group_id, group_size)``.

    Expects distinct string ids and undirected edges ``(a, b)``. ``group_id`` is the minimum id in
    the component. Edges may reference vertices missing from ``nodes``; these provide connectivity
    but are excluded from the output, ``group_id`` and ``group_size``.
    """
    labels = label_components(edges, edges_per_task).withColumnRenamed("node", "id")
    labelled = checkpoint(
        nodes.select("id")
        .join(labels, "id", "left")
        .withColumn("label", coalesce("label", "id"))
    )
    groups = labelled.groupBy("label").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labelled, groups, ["label"]).drop("label")


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``(node, label)`` for the endpoints of edges ``(a, b)``.

    Each label is a representative node of the connected component.
    """
    edges, n_edges = run_with_metrics(
        stage, edges.where("a != b").distinct(), count("*")
    )
    n_tasks = max(1, -(-(n_edges or 0) // edges_per_task))
    # Range partitioning co-locates a vertex's edges but still splits those of high-degree vertices.
    partitioned_edges = (
        edges.coalesce(1)
        if n_tasks == 1
        else edges.repartitionByRange(n_tasks, "a", "b")
    )
    id_type = edges.schema["a"].dataType.simpleString()
    local_roots = partitioned_edges.mapInPandas(
        partial(_contract_local_components, seed=seed),
        f"node {id_type}, root {id_type}",
    )
    if n_tasks == 1:
        return stage(local_roots.withColumnRenamed("root", "label"))

    # A node has at most one root per task, which bounds the size of the collected sets.
    nodes = stage(
        local_roots.groupBy("node").agg(
            min_by("root", xxhash64("root", lit(seed))).alias("label"),
            collect_set("root").alias("roots"),
        )
    )
    cross_partition_edges = nodes.select(
        col("label").alias("a"), explode("roots").alias("b")
    )
    merged_labels = label_components(
        cross_partition_edges, edges_per_task, seed + 1
    ).toDF("label", "merged")
    relabelled = lookup_join(nodes.drop("roots"), merged_labels, ["label"], "left")
    return stage(relabelled.select("node", coalesce("merged", "label").alias("label")))


def _contract_local_components(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    """Map each vertex in a partition to the minimum-hash vertex in its local component."""
    frames = list(batches)
    if not frames:
        return
    endpoint_idx, nodes = pd.factorize(pd.concat(frames).to_numpy().ravel())
    hash_order = np.argsort(
        pd.util.hash_array(nodes, hash_key=f"{seed:016d}", categorize=False)
    )
    nodes = nodes[hash_order]
    edges = np.argsort(hash_order)[endpoint_idx].reshape(-1, 2)

    root = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pd.DataFrame({"node": nodes, "root": nodes[root]})
