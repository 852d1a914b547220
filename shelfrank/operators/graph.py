"""Connected components and random walks on neighbour graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank import limits
from shelfrank.operators.arrays import as_numpy
from shelfrank.operators.skew import salted_join
from shelfrank.scratch import materialize, materialize_with_count

STEPS_PER_CHECKPOINT = 5


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract each component to a star, linking its other nodes directly to its minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges in bounded chunks to avoid shuffling cliques."""
    max_edges = limits.GRAPH_TASK_EDGES.of(edges)

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((2, 0), np.int64)]
        n_buffered = 0
        for batch in batches:
            buffer.append(np.stack([as_numpy(column) for column in batch.columns]))
            n_buffered += len(batch)
            if n_buffered > max_edges:
                yield pa.record_batch(
                    list(contract_to_stars(np.hstack(buffer))), ["node", "root"]
                )
                buffer, n_buffered = buffer[:1], 0
        yield pa.record_batch(
            list(contract_to_stars(np.hstack(buffer))), ["node", "root"]
        )

    return edges.mapInArrow(contract, "node BIGINT, root BIGINT")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), ["node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars, meaning no node with an outgoing edge has another edge."""
    endpoints = edges.select("node", F.lit(True).alias("leads")).union(
        edges.select("root", F.lit(False))
    )
    node_status = endpoints.groupBy("node").agg(
        (F.bool_or("leads") & (F.count("*") > 1)).alias("is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is its component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until all components are stars
    or the remaining edges fit in one task. Converges in few iterations, even for long chains.
    """
    edges = materialize(_contract_within_partitions(edges).distinct())
    while edges.count() > limits.GRAPH_TASK_EDGES.of(edges):
        if _has_converged(edges):
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return _contract_within_partitions(edges.coalesce(1))


def compute_pagerank(
    nodes: DataFrame, entries: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for the products in ``nodes``, using list entries as edges weighted by ``r``.

    Similarity is symmetric, so a dangling node (a product without a list) has no incoming edges either.
    It holds only the uniform base rank at each step, so the mass to redistribute is known in advance.
    """
    totals = entries.groupBy("product_id").agg(F.sum("r").alias("total"))
    links = entries.join(totals, "product_id").select(
        "product_id", "rid", (F.col("r") / F.col("total")).alias("share")
    )
    links = materialize(links)
    nodes, n_nodes = materialize_with_count(nodes)
    n_nodes = max(n_nodes, 1)
    n_dangling = n_nodes - totals.count()

    base_rank = 1 / n_nodes
    outgoing = links.withColumn("inflow", F.lit(0.0))
    for step in range(1, steps + 1):
        weight = base_rank + F.coalesce("inflow", F.lit(0.0))
        incoming = outgoing.groupBy(F.col("rid").alias("product_id")).agg(
            (damping * F.sum(weight * F.col("share"))).alias("inflow"),
            F.count("*").alias("in_links"),
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            incoming = materialize(incoming)
        outgoing = links.join(incoming, "product_id", "left")
        base_rank = (1 - damping + damping * n_dangling * base_rank) / n_nodes

    result = nodes.join(incoming, "product_id", "left").fillna(0)
    return result.select(
        "product_id", (base_rank + F.col("inflow")).alias("weight"), "in_links"
    )
