"""Maximal independent set and connected components for name clustering, with 64-bit node ids.

Both algorithms alternate a partition-local step with joins that propagate results across
partitions. This avoids running one Spark job per edge of a long path.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, isnull

from ledgerwash.functions.hashing import mix64
from ledgerwash.operators.columns import union_all
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import Stored, checkpoint, materialize

_MAX_EDGES_IN_MEMORY = 500_000

# Node states, ordered so that a node's state is at most the negation of each earlier neighbour's.
_PASSED_OVER, _UNDECIDED, _TAKEN = -1, 0, 1


def greedy_independent_set(nodes: DataFrame, edges: DataFrame) -> Stored:
    """Select nodes in ascending id order, skipping any with an already selected neighbour.

    ``nodes`` and the result have the column node; ``edges`` has earlier and later. Each iteration
    resolves at least the lowest range of ids, and usually almost all nodes (Blelloch, Fineman and
    Shun, 2012).
    """
    # Self-loops mark the start of each node's edges and ensure isolated nodes are included.
    self_loops = nodes.select(col("node").alias("earlier"), col("node").alias("later"))
    edges = edges.select("earlier", "later").unionByName(self_loops)
    results: list[Stored] = []
    while True:
        partitioned = edges.repartitionByRange("later")
        sorted_edges = partitioned.sortWithinPartitions("later", desc("earlier"))
        node_states = materialize(
            sorted_edges.mapInArrow(_process_node_range, "node bigint, taken boolean"),
            undecided=count_if(isnull("taken")),
        )
        selected = node_states.where("taken").select("node")
        results.append(selected)
        if not node_states.metrics["undecided"]:
            return (
                selected
                if len(results) == 1
                else materialize(union_all(part.frame for part in results))
            )

        excluded = _filter_incident_edges(edges, "earlier", selected).select(
            col("later").alias("node")
        )
        undecided = node_states.frame.where(isnull("taken")).select("node")
        remaining = materialize(
            undecided.join(excluded.distinct(), "node", "left_anti")
        )
        edges = checkpoint(
            _filter_incident_edges(
                _filter_incident_edges(edges, "later", remaining), "earlier", remaining
            )
        )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a component column to ``nodes`` with the id of each component's representative node.

    ``nodes`` has the column node; ``edges`` has source and target. Each task reduces its edges to
    one per node before anything is materialized or shuffled, and every node is then contracted
    into a neighbour. Randomizing the contraction order on each iteration shrinks the graph
    geometrically (Bögeholz, Brand and Todor, 2020).
    """
    labelled = nodes.withColumn("component", col("node"))
    for iteration in count():
        to_star_edges = partial(_reduce_partition_edges, draw=iteration)
        star_edges = materialize(
            edges.select("source", "target").mapInArrow(
                to_star_edges, "source bigint, target bigint"
            )
        )
        if not star_edges.rows:
            break
        mapping = materialize(
            star_edges.frame.groupBy(col("source").alias("node")).agg(
                F.min("target").alias("_into")
            )
        )
        labelled = checkpoint(_remap_nodes(labelled, "component", mapping))
        contracted = _remap_nodes(
            _remap_nodes(star_edges.frame, "source", mapping), "target", mapping
        )
        edges = contracted.where("source != target").distinct()
    return labelled


def reduce_to_star_edges(
    edges: Iterable[np.ndarray], draw: int = 0
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to about one per node, preserving connected components.

    Each input array has two rows, one per endpoint. The result has the columns source and target.
    """
    star_edges = np.empty((2, 0), np.int64)
    buffer, buffered_count = [], 0
    for batch in edges:
        buffer.append(batch)
        buffered_count += batch.shape[1]
        if buffered_count >= _MAX_EDGES_IN_MEMORY:
            star_edges = _build_star_edges(np.hstack([star_edges, *buffer]), draw)
            buffer, buffered_count = [], 0
            if star_edges.shape[1] >= _MAX_EDGES_IN_MEMORY:
                yield pa.record_batch(list(star_edges), names=["source", "target"])
                star_edges = star_edges[:, :0]
    star_edges = _build_star_edges(np.hstack([star_edges, *buffer]), draw)
    yield pa.record_batch(list(star_edges), names=["source", "target"])


def _filter_incident_edges(edges: DataFrame, endpoint: str, nodes: Stored) -> DataFrame:
    return join_lookup(
        edges, nodes.select(col("node").alias(endpoint)), [endpoint], "left_semi"
    )


def _remap_nodes(df: DataFrame, column: str, mapping: Stored) -> DataFrame:
    joined = join_lookup(
        df, mapping.select(col("node").alias(column), "_into"), [column]
    )
    return joined.withColumn(column, coalesce("_into", column)).drop("_into")


def _process_node_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run greedy selection on one range partition.

    A node stays undecided (null) if its state depends on another partition.
    """
    # Index 0 is a sentinel for all nodes in earlier partitions.
    nodes = np.zeros(1, np.int64)
    states = np.full(1, _UNDECIDED, np.int8)
    size = 1
    for batch in batches:
        earlier, later = (column.to_numpy() for column in batch.columns)
        new_nodes = later[earlier == later]
        start, size = size, size + len(new_nodes)
        if size > len(nodes):
            nodes = np.resize(nodes, 2 * size)
            states = np.resize(states, 2 * size)
        nodes[start:size], states[start:size] = new_nodes, _TAKEN

        endpoints = np.stack([earlier, later])[:, earlier != later]
        earlier_indices, later_indices = np.searchsorted(
            nodes[1:size], endpoints, "right"
        )
        node_indices, offsets = np.unique(later_indices, return_index=True)
        for index, neighbours in zip(
            node_indices.tolist(), np.split(earlier_indices, offsets[1:])
        ):
            states[index] = min(states[index], -states[neighbours].max())
    is_selected = pa.array(
        states[1:size] != _PASSED_OVER, mask=states[1:size] == _UNDECIDED
    )
    yield pa.record_batch({"node": nodes[1:size], "taken": is_selected})


def _reduce_partition_edges(
    batches: Iterable[pa.RecordBatch], draw: int
) -> Iterator[pa.RecordBatch]:
    edges = (
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )
    return reduce_to_star_edges(edges, draw)


def _build_star_edges(edges: np.ndarray, draw: int) -> np.ndarray:
    """Link each node to its component's root: the node with the lowest hash, seeded by ``draw``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    permutation = np.argsort(mix64(mix64(nodes.view(np.uint64)) + np.uint64(draw)))
    nodes = nodes[permutation]
    endpoints = np.argsort(permutation)[endpoints.reshape(2, -1)]
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
