"""Connected components of an edge list, contracted within each partition before any shuffle by node."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.corpus import store

LINKS_PER_TASK = 500_000


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node id reachable through this partition's edges."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edges]).ravel(), return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
    yield pa.record_batch([nodes, nodes[roots]], ["node", "label"])


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, label) for each node in ``edges`` (two long columns), labelled with its component's smallest id.

    Edges are partitioned round-robin, so high-degree nodes cause no skew. When partitions assign different labels to a
    node, the conflicting labels form the edges of a smaller graph, which is solved recursively. If node ids are
    hashes, each level removes a constant fraction of the nodes, even in a long chain.
    """
    edges = store(edges.toDF("node", "other_node"))
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    local_labels = store(
        edges.repartition(num_partitions).mapInArrow(
            _label_local_components, "node long, label long"
        )
    )
    if num_partitions == 1:
        return local_labels
    min_labels = store(local_labels.groupBy("node").agg(F.min("label").alias("least")))
    conflicts = (
        local_labels.join(min_labels, "node")
        .filter(F.col("label") != F.col("least"))
        .select("label", "least")
        .distinct()
    )
    resolved = min_labels.join(
        connected_components(conflicts, edges_per_task).toDF("least", "label"),
        "least",
        "left",
    )
    return store(resolved.select("node", F.coalesce("label", "least").alias("label")))
