import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table, rows_of, run_sql
from twoarm.frames import create_local_df
from twoarm.llm import queries, queries_sql
from twoarm.llm.lexical_search import Bm25, LexicalIndex
from twoarm.llm.range_maxima import ImpactLists, Ranking, SparseTables

QUERY_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_bm25(documents, query_rows, top_k=10, k1=8, b=75):
    doc_stats = [
        (id_, Counter(terms(text))) for id_, text in documents if id_ is not None
    ]
    doc_stats = [(id_, counts, counts.total()) for id_, counts in doc_stats if counts]
    num_docs = len(doc_stats)
    total_length = sum(doc_length for _, _, doc_length in doc_stats)
    doc_freqs = Counter(term for _, counts, _ in doc_stats for term in counts)
    for item_id in {id_ for id_, _ in query_rows}:
        query_counts = Counter(
            term for id_, text in query_rows if id_ == item_id for term in terms(text)
        )
        scores = []
        for id_, counts, doc_length in doc_stats:
            length_norm = 100 - b + b * doc_length * num_docs // total_length
            score = sum(
                query_counts[term]
                * math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
                for term in query_counts.keys() & counts.keys()
            )
            scores += [(-score, id_)] if score else []
        for rank, (score, id_) in enumerate(sorted(scores)[:top_k], 1):
            yield item_id, rank, id_, -score


def posting_lists_from_matrix(impacts):
    """Build posting lists from a term-document matrix sorted by descending document frequency."""
    _, doc_indices = np.nonzero(impacts)
    doc_ids = np.arange(impacts.shape[1]) * 3 - 5
    return (
        ImpactLists(
            doc_ids, (impacts > 0).sum(axis=1), doc_indices, impacts[impacts > 0]
        ),
        doc_ids,
    )


@given(st.lists(st.lists(st.integers(1, 99), min_size=1, max_size=20), max_size=5))
def test_sparse_tables_return_maximum_for_every_range(lists):
    lists.sort(key=len, reverse=True)
    values = [value for sublist in lists for value in sublist]
    tables = SparseTables(np.array(values, int), np.array(list(map(len, lists)), int))
    offset = 0
    for sublist in lists:
        starts, stops = np.array(np.triu_indices(len(sublist) + 1)) + offset
        expected = [
            max(values[start:stop], default=0) for start, stop in zip(starts, stops)
        ]
        assert tables.maxima(starts, stops).tolist() == expected
        offset += len(sublist)


@given(
    st.integers(0, 2**32), st.sampled_from([1, 2, 63, 64, 65, 4096]), st.integers(1, 12)
)
def test_interval_splitting_matches_exhaustive_scoring(seed, num_docs, top_k):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 4, (5, num_docs)) * (
        rng.random((5, num_docs)) < rng.random()
    )
    impacts = impacts[np.argsort(-(impacts > 0).sum(axis=1))]
    weights = rng.integers(1, 3, 5)
    posting_lists, doc_ids = posting_lists_from_matrix(impacts)
    ranking = posting_lists.improve(Ranking(), np.arange(5), weights, top_k)
    expected = sorted(
        (-score, id_) for score, id_ in zip(weights @ impacts, doc_ids) if score
    )
    assert list(zip(-ranking.scores, ranking.doc_ids)) == expected[:top_k]


def test_pruning_skips_most_documents():
    rng = np.random.default_rng(0)
    impacts = rng.integers(1, 10**6, (2, 4096)) * (
        rng.random((2, 4096)) < [[1], [0.02]]
    )
    posting_lists, _ = posting_lists_from_matrix(impacts)
    posting_lists.improve(Ranking(), np.arange(2), np.array([10, 4000]), 10)
    assert 10 <= posting_lists.scored < 200


@pytest.mark.parametrize("block_bytes", [10**6, 700])
def test_ranking_matches_brute_force_with_duplicate_documents(
    strained_spark, block_bytes
):
    texts = [
        f"the {generate_text(n * (n % 3 > 0), 5 + n * (n % 3 > 0) % 90)}"
        for n in range(600)
    ]
    query_rows = [(n, f"The {generate_text(n, 3 + n)}") for n in range(12)] + [
        (20, "the"),
        (21, "unheard"),
    ]
    index = LexicalIndex.build(make_documents(strained_spark, texts).repartition(3), 64)
    results_df = index.search(
        create_local_df(strained_spark, query_rows, QUERY_SCHEMA),
        7,
        Bm25(12, 40),
        block_bytes,
    )

    assert index.segments.count() > 9
    assert_same_rows(
        rows_of(results_df), reference_bm25(enumerate(texts), query_rows, 7, 12, 40)
    )
    plan = results_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == (block_bytes == 10**6) and "NestedLoop" not in plan


def test_handles_edge_case_documents_and_queries(spark):
    query_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ka lo"),
        (3, "same"),
        (3, "x"),
        (30, generate_text(1, 50_000)),
    ]
    queries_df = with_conflicting_columns(
        create_local_df(spark, query_rows, QUERY_SCHEMA)
    )
    results_df = LexicalIndex.build(make_edge_case_documents(spark)).search(
        queries_df, results=20
    )
    assert_same_rows(
        rows_of(results_df),
        reference_bm25([row[:2] for row in edge_case_rows()], query_rows, 20),
    )


def test_stored_index_supports_appending_segments(spark, tmp_path):
    texts = [generate_text(seed, 30) for seed in range(40)]
    query_rows = [(1, generate_text(3, 10))]
    for predicate in ("doc_id % 2 = 0", "doc_id % 2 = 1"):
        partial_index = LexicalIndex.build(
            make_documents(spark, texts).filter(predicate)
        )
        partial_index.segments.write.mode("append").parquet(str(tmp_path))
    index = LexicalIndex.of(spark.read.parquet(str(tmp_path)))
    results_df = index.search(create_local_df(spark, query_rows, QUERY_SCHEMA))
    assert_same_rows(rows_of(results_df), reference_bm25(enumerate(texts), query_rows))


def test_empty_index_or_queries_return_no_results(spark):
    queries_df = create_local_df(spark, [(1, "word")], QUERY_SCHEMA)
    for texts in ([], [None, "?!"]):
        assert (
            LexicalIndex.build(make_documents(spark, texts))
            .search(queries_df)
            .isEmpty()
        )
    assert (
        LexicalIndex.build(make_documents(spark, ["word"]))
        .search(queries_df.limit(0))
        .isEmpty()
    )


def test_benchmark_matches_agree_with_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir("sf0.01"), queries_sql.BENCHMARK_MATCHES)
    assert_same_table(
        queries.benchmark_matches(spark, sample_dir("sf0.01")).toArrow(), expected
    )
