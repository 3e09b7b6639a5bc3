import hashlib
import zlib
from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, rows_of
from twoarm.frames import create_local_df
from twoarm.llm import queries
from twoarm.llm.manifest import (
    MerkleTreeShape,
    build_manifest,
    compute_root_from_proof,
    verify_rows,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, height = [[] for _ in nodes], 0
    while len(nodes) > 1:
        chunks = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for leaf_idx, proof in enumerate(proofs):
            chunk, offset = divmod(leaf_idx // arity**height, arity)
            proof.append(
                ("".join(chunks[chunk][:offset]), "".join(chunks[chunk][offset + 1 :]))
            )
        nodes, height = [digest(*chunk) for chunk in chunks], height + 1
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    """Yield each row with its leaf hash, subroot, root and Merkle proof."""

    def language_key(row):
        return row[2] is not None, (row[2] or "").encode()

    sorted_rows = sorted(
        rows, key=lambda r: (language_key(r), r[0] is not None, r[0] or 0, leaf_of(r))
    )
    groups = [list(members) for _, members in groupby(sorted_rows, language_key)]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, members)), arity) for members in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for members, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(members, proofs):
            yield row, leaf_of(row), subroot, root, proof + subroot_proof


def assert_matches_reference(manifest, rows, arity=2):
    actual = [(*row[:4], list(map(tuple, row.proof))) for row in manifest.collect()]
    assert_same_rows(
        actual, [(row[0], *rest) for row, *rest in reference_manifest(rows, arity)]
    )


@pytest.mark.parametrize(
    "shape", [MerkleTreeShape(), MerkleTreeShape(2, 2), MerkleTreeShape(3, 2)]
)
def test_manifest_matches_reference_around_block_boundaries(strained_spark, shape):
    sizes = {
        None: 5,
        "": 1,
        "B": 2,
        "a": 3,
        "é": 4,
        "￿": 9,
        "🍂": 16,
        "y": 17,
        "hot": 257,
    }
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 7919 % 1000 - 500, "web", lang, n, f"é {n}")
        for n, lang in enumerate(languages)
    ]
    manifest = build_manifest(
        create_local_df(strained_spark, rows, SCHEMA), shape=shape
    )

    assert_matches_reference(manifest, rows, shape.arity)
    assert manifest.where(
        compute_root_from_proof(col("leaf"), col("proof")) != col("root")
    ).isEmpty()
    assert "Python" not in manifest._jdf.queryExecution().executedPlan().toString()


def test_handles_nulls_long_texts_duplicate_rows_and_duplicate_ids(spark):
    rows = [
        (id_, source, lang, None, text) for id_, text, lang, source in edge_case_rows()
    ]
    rows += [(3, "other", "aa", 1, "the same id"), (None,) * 5]
    manifest = build_manifest(
        with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    )
    assert_matches_reference(manifest, rows)


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    row = (1, "web", "aa", 1, "x")
    assert rows_of(build_manifest(create_local_df(spark, [row], SCHEMA))) == [
        (1, *[digest("1:13:web2:aa1:11:x")] * 3, [])
    ]
    assert build_manifest(create_local_df(spark, [], SCHEMA)).isEmpty()


def test_modified_and_inserted_rows_fail_verification_even_with_forged_manifest(spark):
    rows = [(id_, "web", "aa", 1, "x") for id_ in range(5)]
    manifest = build_manifest(create_local_df(spark, rows, SCHEMA))
    # Deliberately corrupt the last two rows and, in the second iteration, the manifest too.
    tampered_df = create_local_df(
        spark, [rows[0], rows[0], (*rows[1][:4], "y"), (9, *rows[1][1:])], SCHEMA
    )
    for candidate_manifest in (manifest, manifest.union(build_manifest(tampered_df))):
        result_df = verify_rows(tampered_df, candidate_manifest, manifest.first().root)
        assert rows_of(result_df) == [(0, True), (0, True), (1, False), (9, False)]


def test_sample_document_proofs_match_reference(spark, sample_dir):
    folder, expected = sample_dir("sf0.01"), []
    documents = pd.read_parquet(f"{folder}/documents.parquet")[
        SCHEMA.replace(",", "").split()[::2]
    ]
    for row, leaf, subroot, root, proof in reference_manifest(
        documents.itertuples(index=False)
    ):
        is_tampered = zlib.crc32(str(row.doc_id).encode()) % 7 == 0
        node = leaf_of(row._replace(n_chars=row.n_chars + is_tampered))
        for left, right in proof:
            node = digest(left, node, right)
        proof_digest = digest(*map("".join, proof))
        expected.append(
            (row.doc_id, leaf, subroot, root, proof_digest, node, not is_tampered)
        )
    assert_same_rows(rows_of(queries.document_proofs(spark, folder)), expected)
