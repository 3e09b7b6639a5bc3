"""Cluster near-duplicate documents: Order MinHash finds candidates, banded alignment verifies them.

No step enumerates all pairs in a bucket. Exact duplicates are merged first. Each bucket's most
representative text, its pivot, is then aligned with the others, which links almost all near
duplicates at linear cost.

Some buckets still contain several clusters after that, such as those of pages sharing a template.
Their texts go through an exact prefix filter, which pairs two texts only if they share one of their
rarest shingles. It misses no pair whose common shingles cover the threshold fraction of both texts,
and generates no candidates for a page that shares nothing but its template.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    md5,
    struct,
)

from twoarm.frames import named, shuffle_partitions
from twoarm.llm.arrays import (
    differs_from_previous,
    to_list_array,
    segment_ids,
    sorted_distinct,
)
from twoarm.llm.order_minhash import OrderMinHash, hash_words
from twoarm.llm.texts import apply_text_udf, runs
from twoarm.operators.components import connected_components
from twoarm.operators.skew import join_salted, look_up
from twoarm.scratch import materialize, materialize_and_release

# Approximate word count per side of a tile, and the minimum word count assumed for each text.
WORDS_PER_TILE = 2**18
_LEAST_WORDS = 256


def cluster_near_duplicates(
    documents: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    words_per_tile: int = WORDS_PER_TILE,
) -> DataFrame:
    """Assign each document a ``class_id``: the smallest ``doc_id`` in its near-duplicate cluster.

    Clusters are the connected components of the similarity graph, and ``kept`` marks the document
    with the smallest id in each. Case and whitespace are ignored, so null, empty and blank texts
    form one cluster. Rows with a null id are dropped and duplicate rows count once. An id with
    several texts is linked through each of them. Long texts are compared in full, other columns are
    ignored, and empty input returns no rows.
    """
    sketch = apply_text_udf(
        documents.sparkSession, method.sketch, "length long, buckets array<long>"
    )
    valid_docs = documents.select(col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    sketched = valid_docs.select("doc_id", _digest(), sketch.alias("sketch"))
    sketches = materialize(sketched.select("doc_id", "digest", "sketch.*"))
    dedup_aggs = named(
        node="min(doc_id)", length="first(length)", buckets="first(buckets)"
    )
    originals = materialize_and_release(sketches.groupBy("digest").agg(*dedup_aggs))
    doc_to_original = look_up(
        sketches.select("doc_id", "digest"),
        originals.select("digest", "node"),
        "digest",
        "doc_id",
    )
    exact_edges = doc_to_original.selectExpr("doc_id AS node", "node AS other").filter(
        "node <> other"
    )

    members = _bucket_members(originals, method)
    words = _hash_candidate_words(valid_docs, members.select("node").distinct())
    pivot_groups, non_pivots = _group_by_pivot(members)
    pivot_components = materialize(
        connected_components(
            _find_verified_edges(pivot_groups, words, method, words_per_tile)
        )
    )
    prefix_buckets = _build_prefix_buckets(
        words.join(_filter_cross_component_texts(non_pivots, pivot_components), "node"),
        method,
    )
    prefix_edges = _find_verified_edges(
        _find_unresolved_buckets(prefix_buckets), words, method, words_per_tile
    )
    clusters = connected_components(
        pivot_components.union(prefix_edges).union(exact_edges)
    )
    return (
        sketches.select("doc_id")
        .distinct()
        .join(clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr("doc_id", "coalesce(component, doc_id) AS class_id")
        .selectExpr("*", "class_id = doc_id AS kept")
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each ``cluster_near_duplicates`` cluster.

    If several rows share that id, keep one whose text sorts first.
    """
    rows = documents.select("doc_id", struct("*").alias("row")).dropna(subset="doc_id")
    clusters = cluster_near_duplicates(documents, method)
    with_row_counts = clusters.join(rows.groupBy("doc_id").count(), "doc_id")
    affected_ids = materialize(
        with_row_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    deduplicated = look_up(rows, affected_ids, "doc_id", by="row.text", how="left_anti")
    if not (repeated_ids := affected_ids.filter("kept")).isEmpty():
        repeated_rows = look_up(
            rows, repeated_ids, "doc_id", by="row.text", how="left_semi"
        )
        min_text_row = named(row="min_by(row, coalesce(row.text, ''))")
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(*min_text_row)
        )
    return deduplicated.select("row.*")


def _digest() -> Column:
    return md5(coalesce("text", lit(""))).alias("digest")


def _bucket_members(originals: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each text's shared buckets and its ``popularity``, the sum of their sizes.

    Texts that collide in n hash tables still share the smallest of those buckets if each skips its
    n - 1 largest, which are mostly caused by boilerplate. ``is_telling`` marks the other buckets.
    """
    entries = originals.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = materialize_and_release(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    buckets_by_size = "sort_array(collect_list(struct(count, bucket))).bucket"
    is_selective = f"place <= size(shared) - {method.sure_agreements} AS is_telling"
    return materialize_and_release(
        join_salted(entries, bucket_sizes, "bucket", by="node")
        .groupBy("node")
        .agg(*named(shared=buckets_by_size, popularity="sum(count)"))
        .join(originals.groupBy("node").agg(F.sum("length").alias("length")), "node")
        .selectExpr("*", "posexplode(shared) AS (place, bucket)")
        .selectExpr("node", "popularity", "length", "bucket", is_selective)
    )


def _hash_candidate_words(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the hashed words of the candidate texts listed in ``nodes``."""

    def pack_word_hashes(texts: pa.Array) -> pa.Array:
        return pa.array([words.tobytes() for words in hash_words(texts)], pa.binary())

    texts = documents.withColumnRenamed("doc_id", "node")
    candidates = look_up(texts, materialize(nodes), "node", by="text", how="left_semi")
    words = apply_text_udf(documents.sparkSession, pack_word_hashes, "binary").alias(
        "words"
    )
    return materialize_and_release(candidates.select("node", words).distinct())


def _group_by_pivot(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group bucket members by pivot, the text with the highest ``popularity`` in the bucket.

    Returns the groups and the non-pivot members.
    """
    most_popular = "max(struct(popularity, node, length))"
    pivots = members.groupBy("bucket").agg(*named(pivot=most_popular, held="count(*)"))
    pivots = materialize(pivots.filter("held > 1"))
    non_pivots = join_salted(members, pivots, "bucket", by="node").filter(
        "node <> pivot.node"
    )
    non_pivots = non_pivots.selectExpr(
        "bucket", "pivot.node AS group", "node", "length", "is_telling"
    )
    non_pivots = materialize_and_release(non_pivots)
    pivot_rows = pivots.selectExpr(
        "pivot.node AS group", "pivot.node", "pivot.length", "true AS asks"
    )
    pivot_groups = pivot_rows.union(
        non_pivots.selectExpr("group", "node", "length", "false")
    ).distinct()
    return pivot_groups.withColumn("component", col("node")), non_pivots.drop("group")


def _filter_cross_component_texts(members: DataFrame, known: DataFrame) -> DataFrame:
    """Return the texts that share an ``is_telling`` bucket with a text in another ``component``."""
    labeled = members.filter("is_telling").join(known, "node", "left")
    labeled = labeled.withColumn("component", coalesce("component", "node"))
    labeled = materialize_and_release(labeled)
    bucket_stats = labeled.groupBy("bucket").agg(
        *named(is_mixed="min(component) < max(component)")
    )
    mixed_buckets = materialize_and_release(bucket_stats.filter("is_mixed"))
    unresolved = look_up(labeled, mixed_buckets, "bucket", by="node", how="left_semi")
    return unresolved.select("node", "length", "component").distinct()


def _build_prefix_buckets(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Assign each text to one ``bucket`` per shingle in its prefix, ordered rarest first.

    Shingles found in only one cluster cannot link clusters, so they are dropped up front. Each
    shingle is counted and joined as one row per chunk of texts, however many of them contain it.
    """

    @arrow_udf("array<bigint>")
    def prefix(packed_words: pa.Array, shared_shingles: pa.Array) -> pa.Array:
        pairs = zip(_unpacked(packed_words), shared_shingles, strict=True)
        prefixes = [
            method.prefix(words, shingles.values.to_numpy())
            for words, shingles in pairs
        ]
        return to_list_array(np.concatenate(prefixes), list(map(len, prefixes)))

    texts = materialize_and_release(texts)
    schema = "shingle bigint, nodes array<bigint>, low bigint, high bigint"
    postings = texts.mapInArrow(partial(_build_shingle_index, method), schema)
    shingle_aggs = named(holders="sum(size(nodes))", is_mixed="min(low) < max(high)")
    mixed_shingles = materialize_and_release(
        postings.groupBy("shingle").agg(*shingle_aggs).filter("is_mixed")
    )
    shingles_by_node = (
        look_up(postings, mixed_shingles, "shingle", by="low")
        .selectExpr("explode(nodes) AS node", "holders", "shingle")
        .groupBy("node")
        .agg(*named(shared="sort_array(collect_set(struct(holders, shingle))).shingle"))
    )
    buckets = explode(prefix("words", "shared")).alias("bucket")
    with_shingles = texts.join(shingles_by_node, "node")
    return materialize_and_release(
        with_shingles.select("node", "length", "component", buckets)
    )


def _build_shingle_index(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an inverted index per chunk: each shingle's ``nodes`` and their min and max component."""
    for chunk in (batch[rows] for batch in batches for rows in runs(batch["words"])):
        shingle_sets = [
            sorted_distinct(method.shingles(words))
            for words in _unpacked(chunk["words"])
        ]
        shingles = np.concatenate(shingle_sets).view(np.int64)
        order = np.argsort(shingles)
        postings = chunk.select(["node", "component"]).take(
            segment_ids(list(map(len, shingle_sets)))[order]
        )
        starts = np.flatnonzero(differs_from_previous(shingles[order]))
        yield pa.record_batch(
            {
                "shingle": shingles[order[starts]],
                "nodes": to_list_array(
                    postings["node"], np.diff(starts, append=len(order))
                ),
                "low": np.minimum.reduceat(postings["component"].to_numpy(), starts),
                "high": np.maximum.reduceat(postings["component"].to_numpy(), starts),
            }
        )


def _unpacked(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(words, "<u4") for words in packed.to_pylist()]


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span several clusters as comparison groups.

    Texts outside a bucket's largest cluster are marked as queries (``asks``).
    """
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .agg(*named(held="count(*)", digest="bit_xor(xxhash64(node))"))
        .groupBy("bucket")
        .agg(
            *named(
                top="max(struct(held, component))",
                digest="bit_xor(digest)",
                kinds="count(*)",
            )
        )
        .filter("kinds > 1")
        # Deduplicate buckets that have identical members.
        .groupBy("digest")
        .agg(*named(bucket="min(bucket)", largest="min(top.component)"))
    )
    return join_salted(
        members, materialize(mixed_buckets), "bucket", by="node"
    ).selectExpr(
        "bucket AS group", "node", "length", "component", "component <> largest AS asks"
    )


def _tiles(groups: DataFrame, words_per_tile: int) -> DataFrame:
    """Tile each group's comparison matrix (queries by all texts), with one row per tile and text."""
    load = f"least(greatest(length, {_LEAST_WORDS}) / {words_per_tile}, 1)"
    shape_aggs = named(
        height=f"ceil(sum(if(asks, {load}, 0)))", width=f"ceil(sum({load}))"
    )
    groups = materialize(groups)
    grid_shapes = materialize(groups.groupBy("group").agg(*shape_aggs))
    row_index = "pmod(xxhash64(node), height)"
    column_index = "pmod(xxhash64(node), width)"
    column_tiles = (
        f"transform(sequence(0, height - 1), row -> row * width + {column_index})"
    )
    row_tiles = f"sequence({row_index} * width, ({row_index} + 1) * width - 1)"
    return (
        join_salted(groups, grid_shapes, "group", by="node")
        .selectExpr(
            "*",
            f"explode(array_union({column_tiles}, if(asks, {row_tiles}, array()))) AS tile",
        )
        .withColumn("asks", expr(f"asks AND tile DIV width = {row_index}"))
        .select("group", "tile", "node", "component", "asks")
    )


def _find_verified_edges(
    groups: DataFrame, words: DataFrame, method: OrderMinHash, words_per_tile: int
) -> DataFrame:
    """Return enough verified edges to connect each query text to every similar text in its group."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        edges = []
        for _, tile in groupby(rows, key=lambda row: row[:2]):
            _, _, nodes, components, is_query, packed_words = zip(*tile, strict=True)
            if any(is_query) and len(nodes) > 1:
                texts = [np.frombuffer(text, "<u4") for text in packed_words]
                pairs = method.links(
                    texts, np.flatnonzero(is_query), np.array(components)
                )
                edges += [(nodes[i], nodes[j]) for i, j in pairs]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    return (
        join_salted(
            materialize(_tiles(groups, words_per_tile)), words, "node", by="tile"
        )
        .select("group", "tile", "node", "component", "asks", "words")
        .repartition(shuffle_partitions(words), "group", "tile")
        .sortWithinPartitions("group", "tile")
        .mapInArrow(compare_tiles, "node bigint, other bigint")
    )
