"""Connected components by randomized contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.joins import lookup_join, annotate_hot_keys
from tillwright.session import checkpoint_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edges `(a, b)` with its `component`'s representative.

    Each iteration merges every node into the minimum of itself and its neighbours, and drops the
    resulting self-loops. The first iteration orders nodes by id, which immediately contracts any
    star centred on its smallest id; later iterations order by a reseeded hash. Each iteration is
    expected to remove a constant fraction of the nodes, so even a path takes O(log n) iterations,
    and converged components add no further cost. Adjacency lists are never materialized.
    """
    mappings = []
    edges = checkpoint_table(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        mappings.append(checkpoint_table(_min_neighbours(edges, step=len(mappings))))
        edges = checkpoint_table(_contract_edges(mappings[-1], edges))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(
            mapping, final_labels, "component", salt_by="node", find_hot_keys=True
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(endpoint: str) -> str:
        return f"struct({f'xxhash64({step}, {endpoint})' if step else '0L'} AS hash, {endpoint} AS node)"

    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({sort_key('a')}, {sort_key('b')}) AS first",
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract_edges(mapping: DataFrame, edges: DataFrame) -> DataFrame:
    """Map edge endpoints to their merged nodes, then drop self-loops and duplicates."""
    edges = annotate_hot_keys(edges, ["a", "b"]).withColumn(
        "edge", F.xxhash64("a", "b")
    )
    for endpoint in ("a", "b"):
        joined_df = lookup_join(
            edges, mapping.toDF(endpoint, "merged"), endpoint, "inner", salt_by="edge"
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("merged", endpoint)
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
