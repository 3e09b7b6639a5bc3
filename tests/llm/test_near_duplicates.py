import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SCHEMA,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows_of
from twoarm.frames import create_local_df
from twoarm.llm import near_duplicates
from twoarm.llm.alignment import banded_edit_distance
from twoarm.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from twoarm.llm.order_minhash import OrderMinHash


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def reference_classes(texts):
    words = [text.lower().split() for text in texts]
    clusters = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        a, b = words[i], words[j]
        if clusters[i] != clusters[j] and 5 * (
            Counter(a) - Counter(b)
        ).total() <= 2 * len(a):
            if 5 * edit_distance(a, b) <= max(len(a), len(b)):
                low, high = sorted((clusters[i], clusters[j]))
                clusters = [low if cluster == high else cluster for cluster in clusters]
    return clusters


def signature_agreement(left, right, minhash):
    left_buckets, right_buckets = (
        minhash.sketch(pa.array([left, right])).field("buckets").to_pylist()
    )
    return np.mean(np.equal(left_buckets, right_buckets))


@settings(max_examples=400, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(0, 25))
def test_banded_edit_distance_matches_full_dp(left, right, limit):
    distance = edit_distance(left, right)
    expected = distance if distance <= limit else None
    assert banded_edit_distance(np.array(left), np.array(right), limit) == expected


def test_banded_edit_distance_handles_long_repetitive_sequences():
    sequence = np.tile([1, 2], 50_000)
    assert (
        banded_edit_distance(
            sequence, np.insert(sequence, [10, 70_000, 99_999], 9), 100
        )
        == 3
    )


def test_signatures_are_sensitive_to_word_order_and_repetition():
    minhash = OrderMinHash(shingle_words=1, samples=2, tables=2000)
    words = [f"w{i}" for i in range(100)]
    text = " ".join(words)
    assert signature_agreement(text, f"  {text.upper()}\n", minhash) == 1
    assert signature_agreement(text, " ".join(words[::-1]), minhash) == 0
    halves_swapped = " ".join(words[50:] + words[:50])
    assert signature_agreement(text, halves_swapped, minhash) == pytest.approx(
        0.5, abs=0.05
    )
    assert signature_agreement(text, f"{text} {text}", minhash) == pytest.approx(
        0.25, abs=0.05
    )


def test_clusters_match_brute_force_when_skewed_buckets_are_tiled(strained_spark):
    base = generate_text(0, 70)
    passage = generate_text(1, 45)
    chain = [generate_text(2, 70)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], seed, 6))
    texts = [
        *(apply_random_edits(base, seed, seed % 10) for seed in range(90)),
        *(
            apply_random_edits(apply_random_edits(base, 1000 + seed // 3, 24), seed, 2)
            for seed in range(30)
        ),
        *(f"{passage} {generate_text(seed, 25)}" for seed in range(100, 130)),
        *chain,
        *[generate_text(3, 30)] * 80,
        f"{generate_text(4, 40)} {generate_text(5, 40)}",
        f"{generate_text(5, 40)} {generate_text(4, 40)}",
        *("la " * count for count in (40, 45, 90)),
    ]
    result_df = cluster_near_duplicates(
        make_documents(strained_spark, texts), words_per_tile=3000
    )
    expected = reference_classes(texts)
    assert rows_of(result_df) == [
        (id_, cluster, id_ == cluster) for id_, cluster in enumerate(expected)
    ]
    assert 40 < len(set(expected)) < 120


def test_detects_heavily_edited_duplicates_and_duplicates_without_whitespace(spark):
    rng = random.Random(0)
    edit_counts = [15, 30, 45] * 40
    pairs = [
        (text, apply_random_edits(text, n, edit_counts[n]))
        for n in range(120)
        for text in [generate_text(n, 300)]
    ]
    for alphabet in ["abcdefghij", "日本語のテキスト。"] * 10:
        text = "".join(rng.choices(alphabet, k=1000))
        pairs.append((text, f"{text[:400]}z{text[401:]}"))
    result_df = cluster_near_duplicates(
        make_documents(spark, [text for pair in pairs for text in pair])
    )
    clusters = dict(rows_of(result_df, "doc_id", "class_id"))
    assert all(cluster in (id_, id_ // 2 * 2) for id_, cluster in clusters.items())
    assert len({*clusters.values()}) <= len(pairs) + 2
    assert all(clusters[id_] % 2 == 0 for id_ in range(240, 280))


@given(st.integers(0, 2**32))
def test_prefixes_overlap_when_shared_shingle_coverage_meets_threshold(seed):
    rng = np.random.default_rng(seed)
    minhash = OrderMinHash()
    left = rng.integers(0, 4, rng.integers(5, 60)).astype("<u4")
    right = np.where(rng.random(len(left)) < 0.08, 9, left).astype("<u4")
    shingles = [minhash.shingles(words).view(np.int64) for words in (left, right)]
    coverage_masks = (
        np.convolve(np.isin(a, b), np.ones(5)) > 0
        for a, b in (shingles, shingles[::-1])
    )
    order = rng.permutation(np.union1d(*shingles))
    left_prefix, right_prefix = (
        minhash.prefix(w, order[np.isin(order, s)])
        for w, s in zip((left, right), shingles)
    )
    assert min(map(np.mean, coverage_masks)) < 0.8 or {*left_prefix} & {*right_prefix}


def test_pages_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    template = generate_text(0, 150)
    tile_row_counts = []
    texts = [f"{template} {generate_text(seed, 60)}" for seed in range(1, 1501)]
    texts += [f"{text} and an ending" for text in texts[:20]]
    original_tiles = near_duplicates._tiles
    original_members = near_duplicates._bucket_members

    def spy_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    def keep_large_buckets(*args):
        """Drop small buckets so that only the prefix filter can find the duplicates."""
        sized_df = original_members(*args).selectExpr(
            "*", "count(*) OVER (PARTITION BY bucket) AS size"
        )
        return sized_df.filter("size > 100").drop("size")

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    monkeypatch.setattr(near_duplicates, "_bucket_members", keep_large_buckets)
    duplicates_df = cluster_near_duplicates(make_documents(spark, texts)).filter(
        "NOT kept"
    )
    assert rows_of(duplicates_df, "doc_id", "class_id") == [
        (1500 + n, n) for n in range(20)
    ]
    assert tile_row_counts[0] < 15 * len(texts) and tile_row_counts[1] < 200


def test_deduplication_keeps_one_unchanged_row_per_cluster_of_edge_cases(spark):
    extra_rows = [
        (60, apply_random_edits(generate_text(1, 200_000), 0, 50)),
        (61, "X "),
        (70, "second"),
        (70, "first"),
    ]
    extra_df = create_local_df(
        spark, [(*row, None, None) for row in extra_rows], SCHEMA
    )
    documents = make_edge_case_documents(spark).unionByName(
        extra_df, allowMissingColumns=True
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert rows_of(deduplicated_df, "doc_id") == [
        (id_,) for id_ in (0, *range(3, 20), 50, 70)
    ]
    assert deduplicated_df.filter("doc_id = 70").first().text == "first"


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()
