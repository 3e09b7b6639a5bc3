"""Build a k-NN graph with NN-descent, which assumes a neighbour's neighbour is likely to be near.

Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011). In each pass, every node is the pivot of a local join over a sample of its
neighbours. A vector is therefore shuffled once per edge, while the number of comparisons is
quadratic in the degree. Vectors are quantized to 16-bit integers, which is precise enough to rank
edges, and are only sent to pivots with a new edge.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    dense_rank,
    expr,
    lit,
    sort_array,
    struct,
)

from twoarm.llm.arrays import differs_from_previous
from twoarm.operators.skew import join_salted
from twoarm.scratch import materialize_and_release, distribute_package

# On average, each pivot that samples a node contributes one of its current nearest neighbours.
_PROPOSALS_PER_PIVOT = 4
_GATHER_TASK_MULTIPLIER = 3
_INT16_MAX = 2**15 - 1


def build_knn_graph(
    nodes: DataFrame, num_nodes: int, degree: int, passes: int, num_tasks: int
) -> DataFrame:
    """Compute the adjacency list (``links``) of each node (0-based ``node``, ``vector``).

    Each list holds the ``degree`` nearest neighbours found, plus the nearest reverse neighbours.
    """
    distribute_package(nodes.sparkSession)
    graph = nodes.select(
        "node",
        array().cast("array<struct<cost: float, other: bigint>>").alias("nearest"),
        sample_nodes("node", degree, num_nodes).alias("links"),
        lit(True).alias("has_news"),
    )
    to_int16 = (
        f"transform(vector, value -> smallint(rint(value / largest * {_INT16_MAX})))"
    )
    with_max = nodes.selectExpr(
        "*", "greatest(array_max(vector), -array_min(vector)) AS largest"
    )
    scale = f"largest / {_INT16_MAX} AS unit"
    quantized = materialize_and_release(
        with_max.selectExpr("node", f"{to_int16} AS vector", scale)
    )
    for seed in range(passes):
        existing = graph.selectExpr("node", "inline(nearest)")
        proposed = _propose_edges(graph, quantized, degree, seed, num_tasks)
        edges = _keep_nearest_edges(existing.unionByName(proposed), degree)
        graph = _with_links(
            materialize_and_release(edges.coalesce(num_tasks)), graph, degree, num_tasks
        )
    return graph.select("node", "links")


def sample_nodes(seed_column: str, sample_size: int, num_nodes: int) -> Column:
    """Sample evenly spaced nodes from a random start, or all nodes if there are too few."""
    num_nodes = max(num_nodes, 1)
    stride = f"1 + pmod(hash({seed_column}), {max(1, num_nodes // sample_size)})"
    node = f"pmod(pmod(xxhash64({seed_column}), {num_nodes}) + step * ({stride}), {num_nodes})"
    return expr(
        f"transform(sequence(1L, {min(sample_size, num_nodes)}), step -> {node})"
    )


def _propose_edges(
    graph: DataFrame, nodes: DataFrame, degree: int, seed: int, num_tasks: int
) -> DataFrame:
    """Join each pivot to its sampled neighbours and find new candidate edges among them."""
    shuffled = f"sort_array(transform(links, link -> struct(hash({seed}, node, link), link))).link"
    sample = f"array_union(slice({shuffled}, 1, {degree}), array(node))"
    sampled = graph.filter("has_news").selectExpr(
        "node AS pivot", f"explode({sample}) AS node"
    )
    # Existing neighbour ids are shuffled as 16-bit remainders. The modulus changes with each pass,
    # so a node skipped because of a collision is considered in the next one.
    modulus = _INT16_MAX - seed
    members = graph.join(nodes, "node").selectExpr(
        "node",
        "vector",
        "unit",
        f"transform(nearest, edge -> smallint(edge.other % {modulus})) AS known",
        f"coalesce(get(nearest, {degree - 1}).cost, float('inf')) AS bar",
    )
    return (
        join_salted(
            sampled,
            materialize_and_release(members.coalesce(num_tasks)),
            "node",
            by="pivot",
        )
        .repartition(_GATHER_TASK_MULTIPLIER * num_tasks, "pivot")
        .sortWithinPartitions("pivot")
        .mapInArrow(
            partial(_local_join_batches, modulus),
            "node bigint, cost float, other bigint",
        )
    )


def _keep_nearest_edges(edges: DataFrame, degree: int) -> DataFrame:
    """Keep each node's ``degree`` lowest-cost distinct edges.

    Spark applies the rank limit before the shuffle, which reduces skew from hub nodes.
    """
    rank = dense_rank().over(Window.partitionBy("node").orderBy("cost", "other"))
    top_edges = edges.withColumn("place", rank).filter(col("place") <= degree)
    nearest = sort_array(collect_set(struct("cost", "other"))).alias("nearest")
    return top_edges.groupBy("node").agg(nearest)


def _with_links(
    graph: DataFrame, previous: DataFrame, degree: int, num_tasks: int
) -> DataFrame:
    reverse = graph.selectExpr("node AS other", "inline(nearest) AS (cost, node)")
    incoming = _keep_nearest_edges(reverse, degree).selectExpr(
        "node", "nearest.other AS pointing"
    )
    links = "array_union(nearest.other, coalesce(pointing, array())) AS links"
    has_new_links = (
        "size(array_except(links, coalesce(before, array()))) > 0 AS has_news"
    )
    linked = (
        graph.join(incoming, "node", "left")
        .join(previous.selectExpr("node", "links AS before"), "node", "left")
        .selectExpr("node", "nearest", links, has_new_links)
    )
    return materialize_and_release(linked.coalesce(num_tasks))


def _local_join_batches(
    modulus: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the local join over batches sorted by pivot, keeping each pivot's rows together."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_pivot_start = int(
            np.searchsorted(rows["pivot"], rows["pivot"][-1].as_py())
        )
        pending = [rows.slice(last_pivot_start)]
        if last_pivot_start:
            yield _local_join(rows.slice(0, last_pivot_start), modulus)
    yield from (_local_join(rows, modulus) for rows in pending)


def _local_join(rows: pa.RecordBatch, modulus: int) -> pa.RecordBatch:
    """Find each node's nearest new neighbours in its pivot group, up to its cost bound ``bar``."""
    starts = np.flatnonzero(differs_from_previous(rows["pivot"].to_numpy()))
    sizes = np.diff(starts, append=len(rows))
    members = _to_padded_matrix(rows["node"].to_numpy(), sizes)
    vectors = _to_padded_matrix(
        rows["vector"].flatten().to_numpy().reshape(len(rows), -1), sizes
    )
    existing = (
        rows["known"].flatten().to_numpy(),
        pc.list_value_length(rows["known"]).to_numpy(),
    )

    products = np.matmul(vectors, vectors.swapaxes(1, 2), dtype=float)[members >= 0]
    scales = rows["unit"].to_numpy()
    products *= scales[:, None] * np.repeat(
        _to_padded_matrix(scales, sizes), sizes, axis=0
    )
    nodes, targets = rows["node"].to_numpy(), np.repeat(members, sizes, axis=0)
    is_new = (targets >= 0) & (targets != nodes[:, None])
    remainders = (targets % modulus).astype(np.int16)
    for neighbour in _to_padded_matrix(*existing).T:
        is_new &= remainders != neighbour[:, None]
    # Round to single precision so that a pair has the same cost whichever pivot computes it.
    costs = np.where(is_new, -products, np.nan).astype(np.float32)
    top_k = np.argsort(costs, axis=1)[:, :_PROPOSALS_PER_PIVOT]
    costs, targets = (
        np.take_along_axis(values, top_k, axis=1) for values in (costs, targets)
    )
    accepted = np.nonzero(costs <= rows["bar"].to_numpy()[:, None])
    return pa.record_batch(
        {
            "node": nodes[accepted[0]],
            "cost": costs[accepted],
            "other": targets[accepted],
        }
    )


def _to_padded_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Split ``values`` into rows of the given ``lengths``, padded to equal width with -1."""
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.full((*mask.shape, *values.shape[1:]), -1, values.dtype)
    padded[mask] = values
    return padded
