"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.operators.joins import salted_left_join
from cellwatch.runtime import stage


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` of undirected edges (``node``, ``neighbour``) with its ``component``.

    The label is one of the component's nodes; nodes with no edge to another node are omitted. Uses
    randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with
    the lowest hash among those it reaches within a partition, with a new seed per iteration. The
    graph shrinks in every iteration, and even a long chain needs only logarithmically many.
    High-degree nodes are reduced within each partition before any join, and salting handles the
    remaining skew.
    """
    merge_mappings = []
    while True:
        edges = _normalize_edges(edges)
        n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        local_labels = _find_local_components(
            edges.repartition(n_tasks, "node", "neighbour"), seed=len(merge_mappings)
        )
        if n_tasks == 1:
            break
        local_labels = stage(local_labels)
        representative = F.expr(
            f"min_by(component, xxhash64(component, {len(merge_mappings)})) AS merged"
        )
        merge_mappings.append(stage(local_labels.groupBy("node").agg(representative)))
        partial_edges = stage(
            local_labels.join(merge_mappings[-1], "node")
            .select("merged", "component")
            .distinct()
        )
        edges = salted_left_join(
            partial_edges, merge_mappings[-1].toDF("component", "other"), "component"
        )
        edges = edges.selectExpr("merged AS node", "other AS neighbour")
    labels = stage(local_labels)
    for mapping in reversed(merge_mappings):
        labels = salted_left_join(mapping, labels.toDF("merged", "component"), "merged")
        labels = labels.selectExpr("node", "coalesce(component, merged) AS component")
    return labels


def find_component_roots(
    sort_keys: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's root: the node with the lowest sort key in its connected component.

    Nodes are indices into ``sort_keys``; ``src`` and ``dst`` hold the endpoints of the edges.
    """
    nodes_by_rank = np.argsort(sort_keys)
    ranks = np.argsort(nodes_by_rank)
    parents = np.arange(len(sort_keys))
    src, dst = ranks[src], ranks[dst]
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return nodes_by_rank[parents[ranks]]


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Find components within each partition, using the lowest-hash node as ``component``."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(batches).columns
            ]
            endpoints = np.concatenate(columns[:2])
            hashes = np.concatenate(columns[2:])
            nodes, first_idx, inverse_idx = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            roots = find_component_roots(hashes[first_idx], *np.split(inverse_idx, 2))
            yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    hash_exprs = (
        f"xxhash64({endpoint}, {seed}) AS {endpoint}_key"
        for endpoint in ("node", "neighbour")
    )
    return edges.selectExpr("*", *hash_exprs).mapInArrow(
        label_partition, "node long, component long"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints, deduplicate and materialize the result."""
    undirected = edges.where("node <> neighbour").selectExpr(
        "bigint(least(node, neighbour)) AS node",
        "bigint(greatest(node, neighbour)) AS neighbour",
    )
    return stage(undirected.distinct())
