"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wickline.llm.corpus import prevent_broadcast
from wickline.operators.frames import join_summary
from wickline.session import materialize_scratch_table


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list ``(a, b)``, ignoring self-loops.

    Returns ``node`` and ``component``, a representative node of its component.

    Each iteration maps every node to the lowest-hashing node among itself and its neighbours, then relabels the edges.
    The graph shrinks by a constant factor, so even a chain takes O(log n) iterations. Neighbours are only aggregated
    or joined, never collected into an adjacency list.
    """
    contractions = []
    # Materialize before any shuffle, since a retried task may emit different edges for the same components.
    edges_df = materialize_scratch_table(_normalize_edges(edges_df), "links")
    while not edges_df.isEmpty():
        endpoints_df = edges_df.select(explode(array("a", "b")).alias("node"), "a", "b")
        hash_a, hash_b = (
            xxhash64(lit(len(contractions)), endpoint) for endpoint in "ab"
        )
        representative = min_by(
            when(hash_a < hash_b, col("a")).otherwise(col("b")), least(hash_a, hash_b)
        )
        contractions.append(
            materialize_scratch_table(
                endpoints_df.groupBy("node").agg(representative.alias("component")),
                "contraction",
            )
        )
        edges_df = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges_df, "a", contractions[-1]), "b", contractions[-1]
            )
        )
        edges_df = materialize_scratch_table(edges_df.distinct(), "links")

    labels_df = (
        contractions.pop() if contractions else edges_df.toDF("node", "component")
    )
    for contraction_df in reversed(contractions):
        labels_df = _relabel_nodes(contraction_df, "component", labels_df)
    return labels_df


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce an ``(n, 2)`` edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
    return np.column_stack([nodes, nodes[roots]])[nodes != nodes[roots]]


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter(col("a") != col("b"))
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmatched nodes unchanged."""
    labels_df = labels_df.select("node", "component").toDF(column, "label")
    joined_df = join_summary(df, prevent_broadcast(labels_df), [column], "left")
    return joined_df.withColumn(column, coalesce("label", column)).select(*df.columns)
