"""Compute inner products between query vectors and their candidates among the stored vectors.

Stored vectors are partitioned into blocks of a few megabytes. A query vector is shuffled once per
block, along with its candidate nodes in that block, instead of once per node as in a plain join.
Blocks with no requests are not shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, flatten

from twoarm.frames import broadcast_if_small
from twoarm.llm.arrays import (
    differs_from_previous,
    to_list_array,
    sorted_distinct,
    to_struct_array,
)
from twoarm.scratch import materialize, materialize_and_release, distribute_package

# ``cost`` is the negated inner product, so the nearest node sorts first, with ties broken by id.
POOL = "array<struct<cost: double, node: bigint, is_new: boolean>>"

_VALUES_PER_BLOCK = 2**20
_ASKERS_PER_BATCH = 256


@dataclass(frozen=True)
class VectorBlocks:
    """``count`` vectors, indexed from 0 and stored as flat matrices of ``rows`` vectors each."""

    matrices: DataFrame
    count: int
    dimension: int
    rows: int

    @classmethod
    def of(cls, nodes: DataFrame, count: int, dimension: int) -> "VectorBlocks":
        """Build and materialize blocks from a DataFrame of ``node`` and ``vector``."""
        distribute_package(nodes.sparkSession)
        block_size = max(1, _VALUES_PER_BLOCK // dimension)
        matrix_expr = (
            "flatten(sort_array(collect_list(struct(node, vector))).vector) AS vector"
        )
        matrices = nodes.groupBy(expr(f"node DIV {block_size} AS block")).agg(
            expr(matrix_expr)
        )
        return cls(materialize(matrices), count, dimension, block_size)

    @property
    def lanes(self) -> int:
        """The number of partitions each block's requests are split into to keep all cores busy."""
        return math.ceil(
            self.matrices.sparkSession.sparkContext.defaultParallelism / self._blocks
        )

    @property
    def tasks(self) -> int:
        """The number of tasks to use for a stage over these vectors."""
        return self._blocks * self.lanes

    @property
    def _blocks(self) -> int:
        return max(1, math.ceil(self.count / self.rows))

    def nearest(self, queries: DataFrame, keep: int) -> DataFrame:
        """Score each ``owner``'s ``vector`` against its ``wanted`` nodes, excluding ``known`` ones.

        Returns ``found`` per owner: the top ``keep`` nodes per block with cost at most its ``bar``.
        """
        block_size = self.rows
        query_schema = queries.select("owner", "vector", "bar").schema.toDDL()
        requests = queries.mapInArrow(
            lambda batches: _build_block_requests(batches, block_size),
            f"{query_schema}, block bigint, wanted array<int>",
        )
        neighbours = flatten(collect_list("found")).alias("found")
        return self._answers(requests, keep).groupBy("owner").agg(neighbours)

    def scan(self, queries: DataFrame, keep: int) -> DataFrame:
        """Score each ``owner``'s ``vector`` against all nodes; return the top ``keep`` per block."""
        requests = queries.selectExpr(
            "owner",
            "vector",
            "double('inf') AS bar",
            f"explode(sequence(0L, {self._blocks - 1}L)) AS block",
            "CAST(array() AS array<int>) AS wanted",
        )
        responses = self._answers(requests, keep, to_all=True)
        return responses.selectExpr("owner", "inline(found)").drop("is_new")

    def _answers(
        self, requests: DataFrame, keep: int, to_all: bool = False
    ) -> DataFrame:
        """Return the nodes ``found`` per request. An empty ``wanted`` scans the whole ``block``."""
        block_size = self.rows
        dimension = self.dimension
        num_lanes = self.lanes
        requests = requests.selectExpr("*", f"pmod(hash(owner), {num_lanes}) AS lane")
        replicas = self.matrices.selectExpr(
            "*", f"explode(sequence(0, {num_lanes - 1})) AS lane"
        )
        if not to_all and self._blocks > 1:
            requests = materialize_and_release(requests)
            requested_keys = broadcast_if_small(
                requests.select("block", "lane").distinct()
            )
            replicas = replicas.join(
                requested_keys, requested_keys.columns, "left_semi"
            )
        return (
            requests.unionByName(replicas, allowMissingColumns=True)
            .repartitionById(
                self._blocks * num_lanes, expr(f"int(block * {num_lanes} + lane)")
            )
            .sortWithinPartitions(col("wanted").isNotNull())
            .mapInArrow(
                lambda batches: _score_requests(batches, block_size, dimension, keep),
                f"owner bigint, found {POOL}",
            )
        )


def _iter_arrays(list_array: pa.ListArray) -> Iterator[np.ndarray]:
    values = list_array.values.to_numpy()
    offsets = list_array.offsets.to_pylist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:], strict=False))


def _build_block_requests(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Emit one request per query and block, with the candidates' positions within the block."""
    for input_batch in batches:
        for start in range(0, len(input_batch), _ASKERS_PER_BATCH):
            batch = input_batch.slice(start, _ASKERS_PER_BATCH)
            candidates = list(
                map(
                    _exclude_known,
                    _iter_arrays(batch["wanted"]),
                    _iter_arrays(batch["known"]),
                )
            )
            query_indices = np.repeat(np.arange(len(batch)), list(map(len, candidates)))
            block_ids, positions = np.divmod(np.concatenate(candidates), block_size)
            group_starts = np.flatnonzero(
                differs_from_previous(query_indices) | differs_from_previous(block_ids)
            )
            position_lists = to_list_array(
                positions.astype(np.int32), np.diff(group_starts, append=len(positions))
            )
            requests = batch.select(["owner", "vector", "bar"]).take(
                query_indices[group_starts]
            )
            yield requests.append_column(
                "block", block_ids[group_starts]
            ).append_column("wanted", position_lists)


def _exclude_known(wanted: np.ndarray, known: np.ndarray) -> np.ndarray:
    all_nodes = sorted_distinct(np.concatenate([wanted, known]))
    return np.delete(all_nodes, np.searchsorted(all_nodes, known))


def _score_requests(
    batches: Iterator[pa.RecordBatch], block_size: int, dimension: int, keep: int
) -> Iterator[pa.RecordBatch]:
    """Score a partition's requests batch by batch. The first row must hold the block's matrix."""
    matrix, node_offset = None, 0
    for batch in batches:
        if matrix is None:
            matrix = (
                batch["vector"][0]
                .values.to_numpy()
                .astype(float)
                .reshape(-1, dimension)
            )
            node_offset = batch["block"][0].as_py() * block_size
            batch = batch.slice(1)
        nodes, costs = [], []
        requests = (
            _iter_arrays(batch["vector"]),
            _iter_arrays(batch["wanted"]),
            batch["bar"].to_pylist(),
        )
        for vector, candidates, max_cost in zip(*requests, strict=True):
            candidate_vectors = (
                matrix.take(candidates, axis=0) if len(candidates) else matrix
            )
            cost = -(candidate_vectors @ vector.astype(float))
            eligible = np.flatnonzero(cost <= max_cost)
            top_k = eligible[np.argsort(cost[eligible], kind="stable")[:keep]]
            nodes.append(candidates[top_k] if len(candidates) else top_k)
            costs.append(cost[top_k])
        if nodes:
            node_ids = np.concatenate(nodes).astype(np.int64) + node_offset
            entries = to_struct_array(
                cost=np.concatenate(costs), node=node_ids, is_new=node_ids >= 0
            )
            neighbours = to_list_array(entries, list(map(len, nodes)))
            yield pa.record_batch({"owner": batch["owner"], "found": neighbours})
