"""Connected components of a sparse graph, with per-partition contraction before iterating."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.llm.frames import materialize_and_cleanup
from tillwright.operators.components import connected_components

LINKS_PER_TASK = 250_000

_LABEL_SCHEMA = pa.schema({"node": pa.int64(), "component": pa.int64()})


def find_connected_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Label each `node` with a representative node of its `component`.

    Expects `n_edges` materialized edges `(a, b)`. Each task contracts a bounded partition into
    star graphs using union-find. Distributed contraction then merges components across partitions.
    """
    n_partitions = math.ceil(n_edges / LINKS_PER_TASK)
    stars = materialize_and_cleanup(
        edges.repartition(n_partitions).mapInArrow(
            _contract_to_stars, "node long, component long"
        )
    )
    return (
        materialize_and_cleanup(connected_components(stars.toDF("a", "b")))
        if n_partitions > 1
        else stars
    )


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    nodes = list(parents)
    yield pa.record_batch([nodes, list(map(find_root, nodes))], schema=_LABEL_SCHEMA)
