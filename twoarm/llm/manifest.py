"""Build a Merkle manifest: a root that commits to every row, and an inclusion proof for each row.

The leaves of each group form a tree, and the groups' subroots form a top-level tree. Each tree is
split into aligned blocks of a few hundred nodes, so no task has to hold an entire group. A block
stores each level as one string of concatenated hex digests: a parent is the hash of a fixed-width
substring, and a node's siblings are the substrings on either side of it. The blocks' roots are the
input nodes of the next tier.

Only digests are shuffled. Proofs are assembled top-down, and per-row proofs are built only in the
final step. The implementation uses SQL functions only.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from twoarm.frames import named, shuffle_partitions
from twoarm.llm.rows import with_row_index
from twoarm.operators.skew import join_salted, look_up
from twoarm.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_HEX_LENGTH = 64
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class MerkleTreeShape:
    """Tree layout: each parent has ``arity`` consecutive children, or fewer at the end of a level.

    ``block_height`` is the number of levels hashed per block; it does not affect any digest.
    """

    arity: int = 2
    block_height: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError("arity must be at least 2 and block_height at least 1")

    @property
    def block_nodes(self) -> int:
        return self.arity**self.block_height


def row_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the concatenated fields.

    Each field is encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null.
    """
    columns = (col(field) if isinstance(field, str) else field for field in fields)
    length_prefixed = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in (column.cast("string") for column in columns)
    )
    return sha2(concat(*length_prefixed), 256)


def build_manifest(
    rows: DataFrame,
    fields: tuple[str, ...] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    shape: MerkleTreeShape = MerkleTreeShape(),
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``carry`` columns.

    A leaf is the ``row_digest`` of ``fields``, and a parent is the SHA-256 of its children's
    concatenated hex digests. Leaves within a group are sorted by ``key``, and groups are sorted
    bytewise by their string value, nulls first. The root of a single-node tree is that node. A
    proof has one step per level, holding the siblings ``before`` and ``after`` the node; see
    ``compute_root_from_proof``.

    Null and empty fields hash differently, null keys sort first, and ties on the key are broken by
    leaf. Duplicate rows get separate leaves. Long texts are hashed in full, other columns are
    ignored, and empty input returns no rows.
    """
    passthrough_columns = (value.alias(name) for name, value in (carry or {}).items())
    leaves = materialize(
        rows.select(
            concat_ws("", concat(lit("+"), col(group).cast("string"))).alias("name"),
            row_digest(*fields).alias("digest"),
            struct(key, *passthrough_columns).alias("item"),
        )
    )
    indexed = with_row_index(leaves, ["name", f"item.`{key}`", "digest"], "place")
    groups = materialize(
        indexed.groupBy("name").agg(*named(tree="min(place)", nodes="count(*)"))
    )
    max_group_size, group_count = groups.selectExpr(
        "coalesce(max(nodes), 0)", "count(*)"
    ).first()

    nodes = look_up(indexed, groups.drop("nodes"), "name", by="place")
    lower_tiers = _build_tiers(
        nodes.withColumn("place", expr("place - tree")), max_group_size, shape
    )
    subroots = with_row_index(
        lower_tiers[-1].selectExpr("tree AS item", "top AS digest"), "item", "place"
    )
    upper_tiers = _build_tiers(subroots.withColumn("tree", lit(0)), group_count, shape)

    root_proof = upper_tiers[-1].selectExpr(
        "tree", "block", "top AS root", f"{_EMPTY_PROOF} AS proof"
    )
    group_proofs = _propagate_proofs(upper_tiers, root_proof, shape).selectExpr(
        "item AS tree", "0L AS block", "digest AS subroot", "root", "proof"
    )
    return _propagate_proofs(lower_tiers, group_proofs, shape).selectExpr(
        "item.*", "digest AS leaf", "subroot", "root", "proof"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof; it matches only if the row is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def serialize_proof(proof: Column) -> Column:
    """Concatenate a proof's sibling digests, level by level from the leaf up and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step.before, step.after)), ""
    )


def verify_rows(
    rows: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: tuple[str, ...] = DOCUMENT_FIELDS,
    key: str = "doc_id",
) -> DataFrame:
    """Return each row's ``key`` and a ``verified`` flag for its inclusion under ``root``.

    Only the root has to be trusted: modified or added rows fail verification, as do rows with a
    forged manifest entry. The input may be any subset of the dataset, in any order, and may
    contain duplicates.
    """
    matches_root = compute_root_from_proof(col("leaf"), col("proof")) == root
    valid_leaves = (
        manifest.filter(matches_root).selectExpr("leaf", "true AS found").distinct()
    )
    leaves = materialize(
        rows.select(col(key).alias("id"), row_digest(*fields).alias("leaf"))
    )
    joined = join_salted(leaves, valid_leaves, "leaf", by="id", how="left")
    return joined.select(col("id").alias(key), expr("found IS TRUE AS verified"))


def _build_tiers(
    nodes: DataFrame, max_tree_size: int, shape: MerkleTreeShape
) -> list[DataFrame]:
    """Group nodes into blocks, recursing on the block roots until every tree fits in one block."""
    blocks = materialize(_blocks(nodes, shape))
    if max_tree_size <= shape.block_nodes:
        return [blocks]
    roots = blocks.selectExpr(
        "tree", "block AS place", "block AS item", "top AS digest"
    )
    return [blocks, *_build_tiers(roots, -(-max_tree_size // shape.block_nodes), shape)]


def _blocks(nodes: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    """Return one row per ``tree`` and ``block``, with its ``items``, ``levels`` and root (``top``).

    A tree's first block is either full or its only block, so it stops at the first single-node
    level. Later blocks always have neighbours, so they hash even a single node up to the full block
    height. Levels are stored as ASCII bytes so that substring lookups need not count characters.
    """
    stride = _DIGEST_HEX_LENGTH * shape.arity
    last_level = "element_at(levels, -1)"
    parents = f"""binary(array_join(transform(sequence(1, length({last_level}), {stride}),
        start -> sha2(substring({last_level}, start, {stride}), 256)), ''))"""
    levels = f"""aggregate(sequence(1, {shape.block_height}),
        array(binary(array_join(nodes.digest, ''))),
        (levels, height) -> if(block = 0 AND length({last_level}) = {_DIGEST_HEX_LENGTH},
                               levels, array_append(levels, {parents})))"""
    return (
        nodes.groupBy("tree", *named(block=f"place DIV {shape.block_nodes}"))
        .agg(*named(nodes="sort_array(collect_list(struct(place, digest, item)))"))
        .select("tree", "block", *named(items="nodes.item", levels=levels))
        .selectExpr("*", f"string({last_level}) AS top")
    )


def _propagate_proofs(
    tiers: list[DataFrame], parent_proofs: DataFrame, shape: MerkleTreeShape
) -> DataFrame:
    """Propagate each top block's columns down to its items, extending ``proof`` at every tier."""
    inherited = [
        column for column in parent_proofs.columns if column not in ("block", "proof")
    ]
    node_index = f"int(slot DIV bigint(pow({shape.arity}, height)))"
    num_before = f"({node_index} % {shape.arity})"
    num_after = f"({shape.arity - 1} - {node_index} % {shape.arity})"

    def slice_digests(level: str, start: str, count: str) -> str:
        return f"string(substring({level}, ({start}) * {_DIGEST_HEX_LENGTH} + 1, {count} * {_DIGEST_HEX_LENGTH}))"

    # Extract each level from the row once, then compute the proof step of every slot from it.
    steps = f"""transform(slice(levels, 1, size(levels) - 1), (level, height) ->
        transform(items, (item, slot) -> struct(
            {slice_digests("level", f"{node_index} - {num_before}", num_before)} AS before,
            {slice_digests("level", f"{node_index} + 1", num_after)} AS after)))"""
    members = f"""transform(array(struct(levels[0] AS nodes, {steps} AS steps)), own ->
        transform(items, (item, slot) -> struct(
            item, {slice_digests("own.nodes", "slot", "1")} AS digest,
            transform(own.steps, level -> level[slot]) AS steps)))[0]"""
    for blocks in reversed(tiers):
        # Repartition for parallelism: a block is small, but expands to one row per node.
        repartitioned = blocks.repartition(shuffle_partitions(blocks), "tree", "block")
        nodes = (
            repartitioned.join(parent_proofs, ["tree", "block"])
            .selectExpr(*inherited, "proof", f"inline({members})")
            .selectExpr(*inherited, "item", "digest", "concat(steps, proof) AS proof")
        )
        parent_proofs = nodes.selectExpr(*inherited, "item AS block", "proof")
    return nodes
