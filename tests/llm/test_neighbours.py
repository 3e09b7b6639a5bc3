import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, rows_of
from twoarm.frames import create_local_df
from twoarm.llm import vector_blocks
from twoarm.llm.neighbours import NeighbourGraph

SCHEMA = "vec_id bigint, embedding array<float>"


def reference_neighbours(vectors, query_ids, results):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[id_] for id_ in ids], np.float32).astype(float)
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        candidates = [
            i for i in np.argsort(-scores, kind="stable") if ids[i] != query_id
        ]
        for rank, i in enumerate(candidates[:results], 1):
            yield query_id, rank, ids[i], float(scores[i])


def test_recall_across_blocks_with_varying_norms_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_blocks, "_VALUES_PER_BLOCK", 32 * 1000)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(9000, 32)) * rng.uniform(0.5, 1.5, (9000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = create_local_df(spark, vectors.items(), SCHEMA)

    graph = NeighbourGraph.build(embeddings)
    actual = rows_of(graph.search(embeddings.filter("vec_id % 50 = 0")))
    expected = {
        (row[0], row[2]): row[3]
        for row in reference_neighbours(vectors, range(0, 9000, 50), 20)
    }
    hits = {(row[0], row[2]): row[3] for row in actual if (row[0], row[2]) in expected}

    assert graph.vectors.count == 6001 and graph.vectors.matrices.count() == 7
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert hits == pytest.approx({pair: expected[pair] for pair in hits}, rel=1e-12)
    exact_rows = rows_of(graph.search_exactly(embeddings.filter("vec_id % 50 = 0")))
    assert_same_rows(exact_rows, reference_neighbours(vectors, range(0, 9000, 50), 20))


def test_beam_width_increases_until_target_recall_is_reached(spark, caplog):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(600, 24)).tolist()))
    embeddings = create_local_df(spark, vectors.items(), SCHEMA)
    queries = embeddings.filter("vec_id % 20 = 0")
    expected = {
        (row[0], row[2]) for row in reference_neighbours(vectors, range(0, 600, 20), 5)
    }
    low_recall_graph = NeighbourGraph.build(
        embeddings, max_results=5, degree=8, passes=0
    )

    def measure_recall(max_beam):
        result_df = low_recall_graph.search_to_recall(
            queries, beam=128, max_beam=max_beam
        )
        recall = len(
            expected.intersection(rows_of(result_df, "query_id", "vec_id"))
        ) / len(expected)
        assert result_df.first().sample_recall == recall
        return recall

    assert measure_recall(max_beam=4096) >= 0.93 and "A beam of" not in caplog.text
    assert measure_recall(max_beam=128) >= 0.93 and "A beam of 128 finds" in caplog.text
    assert "all vectors" not in caplog.text


def test_falls_back_to_exact_search_when_no_graph_reaches_target_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_blocks, "_VALUES_PER_BLOCK", 8 * 4)
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(1100, 8)).tolist()))
    queries = create_local_df(spark, vectors.items(), SCHEMA)
    graph = NeighbourGraph.build(
        queries.filter("vec_id < 9"), max_results=3, degree=1, passes=0
    )
    empty_df = create_local_df(
        spark, [], "query_id bigint, rank int, vec_id bigint, score double"
    )
    monkeypatch.setattr(NeighbourGraph, "search", lambda *_: empty_df)

    indexed = {id_: vectors[id_] for id_ in range(9)}
    expected = [
        row
        for id_ in vectors
        for row in reference_neighbours(indexed | {id_: vectors[id_]}, [id_], 3)
    ]
    actual = rows_of(graph.search_to_recall(queries))
    assert_same_rows(actual, [(*row, 1.0, True) for row in expected])


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(strained_spark):
    vectors = {5: [1, 0], 3: [1, 0], 9: [1, 1], -2: [1, -1], 2**40: [-1, 0], 7: [0, 2]}
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, np.nan], [np.inf, 1]]
    rows = [
        *vectors.items(),
        (5, [1, 0]),
        (None, [4, 4]),
        *enumerate(invalid_vectors, 100),
    ]
    embeddings = with_conflicting_columns(create_local_df(strained_spark, rows, SCHEMA))
    result_df = NeighbourGraph.build(embeddings).search(embeddings)
    assert_same_rows(rows_of(result_df), reference_neighbours(vectors, vectors, 20))


def test_supports_mixed_dimensions_and_searches_each_query_once(spark, monkeypatch):
    vectors = {id_: [id_ + 1.0, -2.0, 0.5 * id_][: id_ % 3 + 1] for id_ in range(9)}
    embeddings = create_local_df(spark, vectors.items(), SCHEMA)
    query_counts = []
    original_search = NeighbourGraph.search

    def spy_search(graph, queries, beam):
        query_counts.append(queries.count())
        return original_search(graph, queries, beam)

    monkeypatch.setattr(NeighbourGraph, "search", spy_search)
    result_df = NeighbourGraph.build(embeddings).search_to_recall(embeddings, probes=2)
    padded = {id_: [*vector, 0, 0][:3] for id_, vector in vectors.items()}
    assert_same_rows(
        rows_of(result_df),
        [(*row, 1.0, False) for row in reference_neighbours(padded, padded, 20)],
    )
    assert query_counts == [2, 7]


def test_handles_unindexed_queries_and_empty_inputs(spark):
    angles = np.linspace(0, 6, 300)
    rows = [(id_, [np.cos(angle), np.sin(angle)]) for id_, angle in enumerate(angles)]
    embeddings = create_local_df(spark, rows, SCHEMA)
    empty_df = create_local_df(spark, [], SCHEMA)
    graph = NeighbourGraph.build(embeddings, max_results=1, degree=8)
    query = create_local_df(
        spark, [(-1, [3 * np.cos(angles[77]), 3 * np.sin(angles[77])])], SCHEMA
    )

    assert rows_of(graph.search(query), "vec_id") == [(77,)]
    assert rows_of(
        NeighbourGraph.build(embeddings.limit(1)).search(query), "vec_id"
    ) == [(0,)]
    assert graph.search(empty_df).isEmpty()
    assert NeighbourGraph.build(empty_df).search(query).isEmpty()
    assert NeighbourGraph.build(empty_df).search_to_recall(query).isEmpty()
