"""Compute pairwise set intersection sizes from ``members``: distinct (user_key, item) rows.

A self-join would generate every pair for every user, and a bot that belongs to all sets would skew
a single task. Instead, users with identical memberships are aggregated together, and the items of
a wide user (one with more than ``chunk_size``) are split into chunks that are paired in parallel.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from twoarm.frames import named, shuffle_partitions
from twoarm.scratch import materialize

ITEMS_PER_CHUNK = 128


def overlaps(members: DataFrame, chunk_size: int = ITEMS_PER_CHUNK) -> DataFrame:
    """Return overlapping pairs (``item_a`` < ``item_b``) with set sizes and ``shared`` counts."""
    chunks = materialize(_build_item_chunks(members, chunk_size))
    return _with_item_sizes(_count_pairs(chunks), _count_users_per_item(chunks))


def find_similar_pairs(
    members: DataFrame, min_jaccard: Fraction, chunk_size: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Return the ``overlaps`` whose exact Jaccard similarity is at least ``min_jaccard``.

    A pair that shares only wide users can reach the threshold only if wide users make up at least
    that fraction of both sets. They therefore generate candidate pairs only among such sets, and
    their contribution to all other pairs is joined in afterwards.
    """
    chunks = materialize(_build_item_chunks(members, chunk_size))
    sizes = _count_users_per_item(chunks)
    meets_threshold = (
        f"{{}} * {min_jaccard.denominator} >= {min_jaccard.numerator} * ({{}})"
    )
    pairs = _count_pairs(chunks.filter("owner IS NULL"))
    wide_members = chunks.filter("owner IS NOT NULL").selectExpr(
        "owner AS user_key", "explode(items) item"
    )
    if not wide_members.isEmpty():
        candidate_items = sizes.filter(
            meets_threshold.format("wide_users", "users")
        ).selectExpr("item")
        wide_pairs = _count_pairs(
            _build_item_chunks(wide_members.join(candidate_items, "item"), chunk_size)
        )
        candidate_pairs = pairs.union(wide_pairs.selectExpr("item_a", "item_b", "0L"))
        pairs = _add_multi_chunk_users(
            materialize(_sum_by_pair(candidate_pairs)), wide_members
        )
    return _with_item_sizes(pairs, sizes).filter(
        meets_threshold.format("shared", "users_a + users_b - shared")
    )


def _build_item_chunks(members: DataFrame, chunk_size: int) -> DataFrame:
    """Build sorted ``items`` arrays of up to roughly ``chunk_size``, each with a ``users`` count.

    For multi-chunk users, ``owner`` holds the user key. Otherwise it is null and identical arrays
    are merged.
    """
    chunk_count = f"int(ceil(count(*) OVER (PARTITION BY user_key) / {chunk_size}))"
    return (
        members.selectExpr("user_key", "item", f"{chunk_count} AS chunks")
        .selectExpr("*", "pmod(hash(item), chunks) AS chunk")
        .groupBy("user_key", "chunks", "chunk")
        .agg(
            *named(
                owner="if(chunks > 1, user_key, NULL)",
                items="sort_array(collect_list(item))",
            )
        )
        .groupBy("owner", "chunks", "chunk", "items")
        .agg(*named(users="count(*)"))
    )


def _count_pairs(chunks: DataFrame) -> DataFrame:
    intra_chunk_pairs = chunks.selectExpr(
        "users", "items", "posexplode(items) AS (place, item_a)"
    ).selectExpr(
        "item_a",
        "explode(slice(items, place + 2, size(items))) AS item_b",
        "users AS shared",
    )
    replicated_chunks = chunks.filter("owner IS NOT NULL").selectExpr(
        "owner", "chunk", "items", "explode(sequence(0, chunks - 1)) AS other"
    )
    lower_chunks = replicated_chunks.filter("chunk < other").toDF(
        "owner", "low", "lows", "high"
    )
    upper_chunks = replicated_chunks.filter("chunk > other").toDF(
        "owner", "high", "highs", "low"
    )
    cross_chunk_pairs = (
        lower_chunks.join(upper_chunks, ["owner", "low", "high"])
        .repartition(shuffle_partitions(chunks))
        .selectExpr("explode(lows) AS one", "highs")
        .selectExpr("one", "explode(highs) AS another")
        .selectExpr("least(one, another)", "greatest(one, another)", "1L")
    )
    return _sum_by_pair(intra_chunk_pairs.union(cross_chunk_pairs))


def _add_multi_chunk_users(pairs: DataFrame, wide_members: DataFrame) -> DataFrame:
    shared_users = pairs.join(
        wide_members.selectExpr("user_key", "item AS item_a"), "item_a"
    ).join(
        wide_members.selectExpr("user_key", "item AS item_b"), ["user_key", "item_b"]
    )
    return _sum_by_pair(pairs.union(shared_users.selectExpr("item_a", "item_b", "1L")))


def _sum_by_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(*named(shared="sum(shared)"))


def _count_users_per_item(chunks: DataFrame) -> DataFrame:
    exploded = chunks.selectExpr("explode(items) AS item", "owner", "users")
    return exploded.groupBy("item").agg(
        *named(users="sum(users)", wide_users="count(owner)")
    )


def _with_item_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    for side in "ab":
        side_sizes = sizes.selectExpr(f"item AS item_{side}", f"users AS users_{side}")
        pairs = pairs.join(side_sizes, f"item_{side}")
    return pairs.selectExpr("item_a", "item_b", "users_a", "users_b", "shared")
