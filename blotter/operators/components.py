"""Connected components of a graph of any size and diameter.

The graph is reduced by randomised contraction (Boegeholz, Brand and Todor, "In-database connected
component analysis", 2020): every node merges into the member of its neighbourhood with the lowest
hash, which removes a constant fraction of the nodes per iteration, even along long paths. Once the
remaining edges fit in one task, it labels them and the labels are propagated back through the
merges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.skew import lookup_join
from blotter.runtime import Measured, checkpoint_with_metrics, get_task_row_limit


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` linked to another by undirected `edges` (`a`, `b`).

    The component ID is an arbitrary node of that component.
    """
    merges: list[Measured] = []
    graph = _deduplicate_edges(edges)
    while graph.count > get_task_row_limit(edges.sparkSession):
        merges.append(_choose_representatives(graph.rows, seed=len(merges)))
        graph = _deduplicate_edges(
            _relabel_endpoint(
                _relabel_endpoint(graph.rows, "a", merges[-1]), "b", merges[-1]
            )
        )

    labels = _label_small_graph(graph.rows)
    for merge in reversed(merges):
        representative_labels = labels.withColumnRenamed("node", "host")
        labels = lookup_join(
            merge.rows, representative_labels, ["host"], "left"
        ).selectExpr("node", "coalesce(component, host) AS component")
    return labels


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    labelled = lookup_join(df, connected_components(edges), ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _deduplicate_edges(edges: DataFrame) -> Measured:
    normalized = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return checkpoint_with_metrics(normalized.distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> Measured:
    neighbors = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")
    candidate = f"min_by(neighbor, xxhash64({seed}, neighbor))"
    representative = f"if(xxhash64({seed}, {candidate}) < xxhash64({seed}, node), {candidate}, node) AS host"
    return checkpoint_with_metrics(
        neighbors.groupBy("node").agg(F.expr(representative))
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, merge: Measured) -> DataFrame:
    representatives = merge.narrowed(lambda df: df.toDF(endpoint, "host"))
    return (
        lookup_join(edges, representatives, [endpoint])
        .drop(endpoint)
        .withColumnRenamed("host", endpoint)
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need the package installed.
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in batches]
        )
        encoded = endpoints.dictionary_encode()
        nodes = encoded.dictionary
        a, b = np.split(encoded.indices.to_numpy(), 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes.take(root)})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
