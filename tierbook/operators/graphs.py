"""Graph algorithms as iterative joins. Each iteration is materialized to truncate lineage and survive failures."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.operators.joins import lookup_join
from tierbook.operators.staging import materialize


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `target` with the lowest hash among itself and its neighbours."""
    endpoints = F.array("a", "b")
    return (
        edges.select(F.explode(endpoints).alias("node"), "a", "b")
        .select("node", F.explode(endpoints).alias("neighbour"))
        .groupBy("node")
        .agg(
            F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour")).alias("target")
        )
    )


def _relabel_nodes(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, if it has one."""
    node_mapping = targets.select(
        F.col("node").alias(column), F.col("target").alias("_moved")
    )
    return (
        lookup_join(df, node_mapping, column)
        .withColumn(column, F.coalesce("_moved", column))
        .drop("_moved")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(undirected.filter(F.col("a") != F.col("b")).distinct(), "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` of the bigint edges `(a, b)` with a representative node of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into its
    lowest-hash neighbour, shrinking each component by a constant factor on average. Even long chains
    converge in a logarithmic number of iterations, and fully contracted components drop out immediately.
    """
    edges = _normalize_edges(edges)
    merge_history = []
    for seed in itertools.count():
        merge_history.append(materialize(_find_merge_targets(edges, seed), "merges"))
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", merge_history[-1]), "b", merge_history[-1]
            )
        )
        if edges.isEmpty():
            break
    labels = merge_history.pop()
    while merge_history:
        labels = _relabel_nodes(merge_history.pop(), "target", labels)
    return labels.withColumnRenamed("target", "component")


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve `(node, target, arrived)` links to `(node, target, hops)`, where `arrived` marks a terminal link.

    Each node has at most one outgoing link. Nodes with cyclic or dangling chains are dropped. Pointer jumping
    doubles the path length per iteration, so it is safe to stop once an iteration resolves no new nodes.
    """
    paths = materialize(links.withColumn("hops", F.lit(1).cast("long")), "paths")
    num_resolved = 0
    while num_resolved < (num_resolved := paths.filter("arrived").count()):
        next_paths = paths.toDF(
            *[f"next_{name}" for name in paths.columns]
        ).withColumnRenamed("next_node", "target")
        extended = lookup_join(
            paths.filter(~F.col("arrived")), next_paths, "target", "inner"
        ).select(
            "node",
            F.col("next_target").alias("target"),
            F.col("next_arrived").alias("arrived"),
            (F.col("hops") + F.col("next_hops")).alias("hops"),
        )
        paths = materialize(paths.filter("arrived").unionByName(extended), "paths")
    return paths.filter("arrived").select("node", "target", "hops")
