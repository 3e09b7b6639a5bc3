"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths of any length
contract in a logarithmic number of passes, and no adjacency list is ever collected into one row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twoarm.frames import named
from twoarm.operators.skew import join_salted
from twoarm.scratch import materialize, materialize_and_release, distribute_package

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column edge table with the minimum node id in its ``component``.

    Edges are first partitioned across all cores, with at most about ``edges_per_task`` per task,
    and each partition is contracted locally to reduce the number of global passes. Range
    partitioning colocates the edges of a typical node and splits those of a high-degree node.
    """
    distribute_package(edges.sparkSession)
    endpoints = named(
        low="bigint(least(one, other))", high="bigint(greatest(one, other))"
    )
    normalized = materialize(edges.toDF("one", "other").dropna().select(*endpoints))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    partitioned = normalized.repartitionByRange(
        max(parallelism, normalized.count() // edges_per_task + 1), "low", "high"
    )
    contracted = materialize(
        partitioned.mapInArrow(_contract_partition, "node bigint, neighbour bigint")
    )
    while not _is_star_forest(contracted):
        contracted = _small_star(_large_star(contracted))
    members = contracted.selectExpr(
        "explode(array(node, neighbour)) AS node", "neighbour AS component"
    )
    return members.distinct()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node to the minimum node of its component within this partition."""
    endpoints = np.hstack(
        [np.zeros((2, 0), np.int64), *(batch.columns for batch in batches)]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    indices = indices.reshape(endpoints.shape)
    roots = np.arange(len(nodes))
    while not np.array_equal(*roots[indices]):
        np.minimum.at(roots, roots[indices].max(axis=0), roots[indices].min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    edges = pa.record_batch({"node": nodes, "neighbour": nodes[roots]})
    yield edges.filter(nodes != nodes[roots])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        *named(centre="least(node, min(neighbour))")
    )
    return join_salted(edges, materialize(min_neighbours), "node", by="neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    new_edges = larger_neighbours.selectExpr("neighbour AS node", "centre AS neighbour")
    return materialize_and_release(new_edges.distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_edges = _with_min_neighbour(edges).selectExpr(
        "if(neighbour = centre, node, neighbour) AS node", "centre AS neighbour"
    )
    return materialize_and_release(new_edges.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a star centre or has its centre as its only neighbour."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*named(degree="count(*)", low="min(neighbour)"))
    )
    return degrees.filter("low < node AND degree > 1").isEmpty()
