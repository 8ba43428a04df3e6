"""Connected components by iterative local contraction.

Each iteration range-partitions the edges by node, and each task contracts its local subgraph. Nodes that appear in
several partitions link the local results, producing a much smaller graph for the next iteration. A high-degree node's
edges are split across tasks like any other range, and random roots keep the iteration count low on long chains.
Once the remaining edges fit in one task's memory budget, the final contraction runs without a shuffle.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from tradewind.operators.joins import Dimension
from tradewind.runtime import materialise_coalesced, pickle_module_by_value

pickle_module_by_value(__name__)

BATCHES_PER_CONTRACTION = 100


def connected_components(
    edges: DataFrame, batches_per_contraction: int = BATCHES_PER_CONTRACTION
) -> DataFrame:
    """Label each `node` in the undirected edges (`a`, `b`) with its `component`, identified by a representative node.

    A task holds at most `batches_per_contraction` Arrow batches of edges in memory.
    """
    node_type = dict(edges.dtypes)["a"]
    rows_per_batch = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )

    def contract(df: DataFrame, seed: int, max_batches: int | None) -> DataFrame:
        def contract_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while chunk := list(islice(batches, max_batches)):
                yield _find_local_roots(pa.Table.from_batches(chunk))

        ranked = df.select(
            "a",
            "b",
            *[xxhash64(column, lit(seed)).alias(f"rank_{column}") for column in "ab"],
        )
        return ranked.mapInArrow(
            contract_partition, f"node {node_type}, root {node_type}"
        )

    edges = materialise_coalesced(edges.select("a", "b").distinct())
    label_stack = []
    for seed in count():
        if edges.count() <= batches_per_contraction * rows_per_batch:
            label_stack.append(
                materialise_coalesced(
                    contract(edges.coalesce(1), seed, None).toDF("node", "component")
                )
            )
            break
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        ).orderBy("a", "b")
        roots = contract(symmetric_edges, seed, batches_per_contraction)
        component = F.min("root").over(Window.partitionBy("node"))
        roots = materialise_coalesced(
            roots.withColumn("component", component).distinct()
        )
        label_stack.append(roots.filter("root = component").select("node", "component"))
        edges = (
            roots.filter("root != component")
            .selectExpr("root AS a", "component AS b")
            .distinct()
        )

    labels = label_stack.pop()
    for prev_labels in reversed(label_stack):
        joined = Dimension(
            labels.toDF("component", "merged_into"), ["component"]
        ).attach(prev_labels, "left")
        labels = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its component within the given edges."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    rank = np.empty(len(endpoints.dictionary), dtype=np.int64)
    rank[endpoints.indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(rank, kind="stable")
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
