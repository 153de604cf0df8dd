"""Distributed connected components for graphs too large for a single task.

Alternating small-star and large-star operations rewire edges until every component is a star rooted
at its smallest node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Both
use a per-node minimum and a lookup join, so a high-degree node's edges are never collected in one
task. Between operations, bounded-size partitions are contracted to stars to reduce iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

STAR_EDGE_SCHEMA = "node bigint, root bigint"

_LINKS_PER_TASK = 2**20


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two 64-bit integer columns. Direction, duplicates and self-loops are ignored.
    """
    endpoint_cols = input_edges.columns
    edges = _contract_edges(
        input_edges.select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
        )
    )
    star_ops = cycle([_small_star, _large_star])
    while not _is_star_forest(edges):
        min_neighbours = materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        edges = _contract_edges(next(star_ops)(edges, min_neighbours))
    return edges


def iter_star_batches(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract (2, n) edge arrays into ``STAR_EDGE_SCHEMA`` batches, preserving connectivity.

    The result depends on edge order, so it must be materialized before it is shuffled.
    """
    buffer, buffer_size = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        buffer_size += 1 + edges.shape[1]
        if buffer_size >= _LINKS_PER_TASK:
            yield _build_star_batch(np.hstack(buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield _build_star_batch(np.hstack(buffer))


def _build_star_batch(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return iter_star_batches(
            np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
        )

    edges = materialize(edges.distinct())
    partitioned_edges = edges.repartition(edges.count() // _LINKS_PER_TASK + 1)
    return materialize(
        partitioned_edges.mapInArrow(contract_partition, STAR_EDGE_SCHEMA)
    )


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, lowest, ["node"])
        .select(source_node, "lowest")
        .toDF("node", "root")
    )


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, lowest.withColumnRenamed("node", "root"), ["root"])
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("as_leaf", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.max("as_leaf").alias("as_leaf"), count("*").alias("links")
    )
    return node_stats.filter("as_leaf = 1 AND links > 1").count() == 0
