"""Approximate nearest neighbour search by inner product over a distributed k-NN graph.

All queries run beam search together, one step at a time. Each keeps a pool of its nearest
candidates, joins the newly added ones to their adjacency lists, and retains the nearest results.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    flatten,
    lit,
    row_number,
    size,
    xxhash64,
)

from twoarm.frames import named
from twoarm.llm.nn_descent import build_knn_graph, sample_nodes
from twoarm.llm.rows import with_row_index
from twoarm.llm.vector_blocks import POOL, VectorBlocks
from twoarm.operators.skew import join_salted
from twoarm.scratch import materialize, materialize_and_release

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_BEAM_PER_RANDOM_ENTRY = 32
_BEAM_PER_WATCHED_NODE = 12


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index that returns up to ``max_results`` neighbours per query.

    ``nodes`` holds a ``node`` index, ``vector`` and ``vec_ids`` for each distinct vector.
    ``links`` holds each node's nearest neighbours and its nearest reverse neighbours.
    """

    nodes: DataFrame
    links: DataFrame
    vectors: VectorBlocks
    max_results: int
    degree: int
    passes: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        max_results: int = 20,
        degree: int = 32,
        passes: int | None = None,
    ) -> "NeighbourGraph":
        """Build an index from the valid rows of ``vec_id`` and ``embedding``.

        Starting from random edges, each NN-descent pass refines every node's ``degree`` nearest
        neighbours. The default is one pass per decimal digit of the node count.

        Rows with equal vectors share one node, so duplicates cannot displace other edges. A row is
        dropped if its id is null, or its vector is null, zero or has a null or non-finite
        component. Shorter vectors are zero-padded to the length of the longest. Duplicate rows
        count once, other columns are ignored, and empty input produces an index that returns no
        results.
        """
        valid_df = _filter_valid_embeddings(embeddings)
        dimension = valid_df.select(F.max(size("vector"))).first()[0] or 1
        nodes = _deduplicate_vectors(_resize_vectors(valid_df, dimension), max_results)
        vectors = VectorBlocks.of(nodes, nodes.count(), dimension)
        passes = _default_passes(vectors.count) if passes is None else passes
        links = build_knn_graph(nodes, vectors.count, degree, passes, vectors.tasks)
        return cls(nodes, links, vectors, max_results, degree, passes)

    def search(self, queries: DataFrame, beam: int = 256) -> DataFrame:
        """Find the neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

        The entry points are a few random nodes plus the node with the query's vector, if any. The
        search keeps the ``beam`` nearest nodes visited so far and expands all new ones, until a
        step changes neither the results nor the nearest twelfth of the beam. A wider beam improves
        recall.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in
        double precision; ties are broken by the smaller id. Queries that are not valid for indexing
        return no rows, and duplicate queries count once.
        """
        if beam <= self.max_results:
            raise ValueError("the beam must be wider than the number of results")
        if not self.vectors.count:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        query_df = self._asking(queries)
        active = self._entering(query_df, math.ceil(beam / _BEAM_PER_RANDOM_ENTRY))
        converged = []
        top_k = f"slice(pool, 1, {self.max_results + 1})"
        num_watched = max(self.max_results + 1, beam // _BEAM_PER_WATCHED_NODE)
        has_changed = expr(
            f"array_contains(slice(pool, 1, {num_watched}).is_new, true)"
        )
        while not (converged and active.isEmpty()):
            pools = _beam_search_step(active, self.links, self.vectors, beam)
            converged.append(
                pools.filter(~has_changed).selectExpr("owner", f"inline({top_k})")
            )
            frontier = expr("filter(pool, entry -> entry.is_new).node")
            active = pools.filter(has_changed).withColumn("via", frontier)
        return self._ranked(reduce(DataFrame.union, converged), query_df)

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Compute the ground truth for ``search`` with one brute-force scan of all vectors.

        Each query is replicated to every block, so the cost is O(queries * vectors).
        """
        query_df = self._asking(queries)
        k = self.max_results + 1
        rank = row_number().over(Window.partitionBy("owner").orderBy("cost", "node"))
        ranked = self.vectors.scan(query_df, k).withColumn("place", rank)
        return self._ranked(materialize(ranked.filter(col("place") <= k)), query_df)

    def search_to_recall(
        self,
        queries: DataFrame,
        min_recall: float = 0.93,
        probes: int = 200,
        beam: int = 256,
        max_beam: int = 4096,
    ) -> DataFrame:
        """Run ``search`` with the narrowest beam that reaches ``min_recall``.

        The beam is tuned by doubling on a deterministic sample of ``probes`` queries, with
        ``search_exactly`` as ground truth; the remaining queries are then searched once. Every row
        includes the measured ``sample_recall``. If ``max_beam`` misses the target, the graph is
        rebuilt with twice the degree and more passes. If that also misses it, all queries fall back
        to ``search_exactly``, a warning about the cost is logged, and ``is_exact`` is set.
        """
        query_df = self._asking(queries).selectExpr("vec_id", "vector AS embedding")
        ids = (
            query_df.select("vec_id")
            .distinct()
            .orderBy(xxhash64("vec_id"))
            .limit(probes)
        )
        probe_ids = broadcast(materialize(ids))
        sample, rest = (
            query_df.join(probe_ids, "vec_id", how)
            for how in ("left_semi", "left_anti")
        )
        expected = materialize(self.search_exactly(sample).select("query_id", "vec_id"))
        num_expected = expected.count()
        for graph, width in self._attempts(beam, max_beam):
            results = materialize_and_release(graph.search(sample, width))
            # Safe to broadcast: there are at most ``max_results`` pairs per probe.
            hits = results.join(
                broadcast(expected), expected.columns, "left_semi"
            ).count()
            recall = hits / num_expected if num_expected else 1.0
            logger.info(
                "A beam of %d finds %.1f%% of the true neighbours", width, 100 * recall
            )
            if recall >= min_recall:
                if not rest.isEmpty():
                    results = results.union(graph.search(rest, width))
                return results.withColumns(
                    {"sample_recall": lit(recall), "is_exact": lit(False)}
                )
        logger.warning(
            "The graph finds too few neighbours; comparing all queries with all vectors"
        )
        return self.search_exactly(queries).selectExpr(
            "*", "1D sample_recall", "true is_exact"
        )

    def _attempts(
        self, beam: int, max_beam: int
    ) -> Iterator[tuple["NeighbourGraph", int]]:
        """Yield the (graph, beam width) configurations to try, cheapest first."""
        yield self, beam
        while beam < max_beam:
            beam = min(2 * beam, max_beam)
            yield self, beam
        logger.warning(
            "A beam of %d finds too few neighbours; building a denser graph", beam
        )
        num_nodes = self.vectors.count
        degree = 2 * self.degree
        passes = self.passes + _default_passes(num_nodes)
        links = build_knn_graph(
            self.nodes, num_nodes, degree, passes, self.vectors.tasks
        )
        yield replace(self, links=links, degree=degree, passes=passes), beam

    def _asking(self, queries: DataFrame) -> DataFrame:
        valid_df = _resize_vectors(
            _filter_valid_embeddings(queries), self.vectors.dimension
        ).distinct()
        return materialize(valid_df.withColumn("owner", xxhash64("vec_id", "vector")))

    def _entering(self, query_df: DataFrame, num_random_entries: int) -> DataFrame:
        digest = "xxhash64(CAST(vector AS array<double>)) AS digest"
        node_digests = self.nodes.selectExpr("node", digest)
        joined = join_salted(
            query_df.selectExpr("*", digest),
            node_digests,
            "digest",
            by="owner",
            how="left",
        )
        random_nodes = sample_nodes("owner", num_random_entries, self.vectors.count)
        frontier = array_append(random_nodes, col("node"))
        initial_state = array().cast(POOL).alias("pool"), array_compact(frontier).alias(
            "via"
        )
        return materialize(joined.select("owner", "vector", *initial_state))

    def _ranked(self, candidates: DataFrame, query_df: DataFrame) -> DataFrame:
        candidates = candidates.join(
            query_df.selectExpr("owner", "vec_id AS query_id"), "owner"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            join_salted(
                candidates, self.nodes.select("node", "vec_ids"), "node", by="owner"
            )
            .selectExpr("query_id", "explode(vec_ids) AS vec_id", "cost")
            .filter("vec_id <> query_id")
            .groupBy("query_id", "vec_id")
            .agg(*named(score="0 - min(cost)"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= self.max_results)
        )


def _default_passes(num_nodes: int) -> int:
    return math.ceil(math.log10(num_nodes + 1))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    # Spark sorts NaN above infinity, and a null component makes the condition null.
    return df.filter(
        """vec_id IS NOT NULL AND forall(vector, value -> abs(value) < double('inf'))
        AND exists(vector, value -> value <> 0)"""
    )


def _resize_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Zero-pad or truncate to ``dimension``, preserving inner products with vectors that long."""
    padding = f"array_repeat(vector[0] - vector[0], {dimension} - size(vector))"
    return df.withColumn(
        "vector", expr(f"slice(concat(vector, {padding}), 1, {dimension})")
    )


def _deduplicate_vectors(df: DataFrame, max_results: int) -> DataFrame:
    """Assign each distinct vector a node index, ordered by its smallest id.

    Duplicates tie in every search, so only the first ``max_results`` ids can ever be returned. One
    extra id is kept in case the query itself is among them.
    """
    rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    capped = (
        df.distinct().withColumn("place", rank).filter(col("place") <= max_results + 1)
    )
    id_aggs = named(vec_ids="collect_list(vec_id)", least_id="min(vec_id)")
    nodes = with_row_index(capped.groupBy("vector").agg(*id_aggs), "least_id", "node")
    return materialize(nodes.drop("least_id"))


def _beam_search_step(
    active: DataFrame, links: DataFrame, vectors: VectorBlocks, width: int
) -> DataFrame:
    """Score each query's frontier (``via``) and its neighbours, and keep the ``width`` nearest."""
    frontier = active.select("owner", explode("via").alias("node"))
    neighbours = (
        join_salted(frontier, links, "node", by="owner")
        .groupBy("owner")
        .agg(flatten(collect_list("links")).alias("reached"))
    )
    requests = active.join(neighbours, "owner", "left").select(
        "owner",
        "vector",
        expr(f"coalesce(get(pool, {width - 1}).cost, double('inf'))").alias("bar"),
        concat("via", coalesce("reached", array())).alias("wanted"),
        col("pool.node").alias("known"),
    )
    visited = (
        "transform(pool, entry -> struct(entry.cost, entry.node, false AS is_new))"
    )
    merged = f"slice(sort_array(concat({visited}, coalesce(found, array()))), 1, {width}) AS pool"
    scored = active.join(vectors.nearest(requests, width), "owner", "left")
    pools = scored.selectExpr("owner", "vector", merged)
    return materialize_and_release(pools.coalesce(vectors.tasks))
