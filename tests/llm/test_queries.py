"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import math
import os
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    edge_case_rows,
    tokenizer_path,
)
from tests.llm.test_neighbours import reference_neighbours as exact_neighbours
from tests.llm.test_packing import assert_contiguous
from tests.support import assert_same_table, rows_of, run_sql
from twoarm.frames import create_local_df
from twoarm.llm import queries, queries_sql


@pytest.fixture(scope="module")
def folder(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def documents(folder):
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    labelled = pd.read_parquet(f"{folder}/documents.parquet").merge(labels, how="left")
    return labelled.assign(
        unseen=[zlib.crc32(str(id_).encode()) % 5 == 0 for id_ in labelled.doc_id]
    )


def test_url_verdicts_match_reference_sql(spark, folder):
    expected = run_sql(folder, queries_sql.URL_VERDICTS)
    assert any(expected["listed_as"].to_pylist())
    assert_same_table(queries.url_verdicts(spark, folder).toArrow(), expected)


def test_language_id_accuracy_on_held_out_documents(spark, folder, documents):
    result = queries.document_languages(spark, folder).toPandas().merge(documents)
    assert len(result) == len(documents) and (result.held_out == result.unseen).all()
    assert (result.lang_pred == result.lang)[result.unseen].mean() >= 0.98


def test_toxicity_error_rates_on_held_out_documents(spark, folder, documents):
    result = queries.toxicity_scores(spark, folder).toPandas().merge(documents)
    positive_rates = result[result.unseen].groupby("toxic").predicted.mean()
    assert (
        len(result) == len(documents)
        and positive_rates[0] <= 0.02
        and positive_rates[1] >= 0.8
    )


def test_quality_error_rates_on_held_out_documents(spark, folder, documents):
    result = queries.document_quality(spark, folder).toPandas().merge(documents)
    keep_rates = (
        result[result.unseen & ~result.base_failed].groupby("quality").kept.mean()
    )
    assert (
        len(result) == len(documents)
        and keep_rates[0] <= 0.05
        and keep_rates[1] >= 0.98
    )


def test_held_out_labels_do_not_leak_into_predictions(
    spark, folder, documents, tmp_path
):
    # Deliberately corrupt the labels of the held-out rows.
    corrupted = documents.copy()
    corrupted.loc[corrupted.unseen, ["lang", "toxic"]] = "xx", 1
    corrupted[["doc_id", "text", "lang"]].to_parquet(tmp_path / "documents.parquet")
    corrupted[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    for query in (queries.document_languages, queries.toxicity_scores):
        results = (query(spark, str(data_dir)) for data_dir in (folder, tmp_path))
        scores = [dict(rows_of(result, "doc_id", "score")) for result in results]
        assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_high_quality_documents_are_closer_to_target_than_low_quality(
    spark, folder, documents
):
    result = queries.target_likeness(spark, folder).toPandas().merge(documents)
    medians = result.groupby("quality").score.median()
    assert len(result) == len(documents) and medians[1] < medians[0]


def test_packing_checksums_match_and_sequence_count_is_minimal(
    spark, folder, documents
):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encodings = tokenizer.encode_batch(list(documents.text), add_special_tokens=False)
    token_ids = {
        id_: np.array([*e.ids, 0], "<u4") for id_, e in zip(documents.doc_id, encodings)
    }
    total_tokens = sum(map(len, token_ids.values()))
    pieces = queries.packed_pieces(spark, folder).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + 2048])
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == total_tokens
    placements = [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    assert assert_contiguous(placements, 2048) == math.ceil(total_tokens / 2048)


def test_nearest_embeddings_recall(spark, folder):
    embeddings = pd.read_parquet(f"{folder}/embeddings.parquet")
    vectors = dict(zip(embeddings.vec_id, embeddings.embedding))
    exact_rows = exact_neighbours(
        vectors, [id_ for id_ in vectors if id_ % 20 == 0], 20
    )
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in exact_rows}
    actual = rows_of(queries.nearest_embeddings(spark, folder), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.98 * len(expected)


def test_each_stage_transforms_previous_stage_output(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    raw = pd.read_parquet(f"{folder}/documents.parquet")
    lang_filtered, quality_filtered, deduplicated, mixed = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert list(mixed.columns) == list(raw.columns) and len(mixed.merge(raw)) == len(
        mixed
    )
    assert (
        set(lang_filtered.doc_id)
        > set(quality_filtered.doc_id)
        > set(deduplicated.doc_id)
        > set(mixed.doc_id)
    )
    assert len(lang_filtered) > 0.99 * len(raw) and deduplicated.text.is_unique
    assert not mixed.doc_id.is_unique
    assert sorted(pieces[pieces.piece == 0].doc_id) == sorted(mixed.doc_id)


def test_pipeline_handles_empty_input(spark, unlabelled):
    make_documents(spark, []).write.parquet(f"{unlabelled}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled).isEmpty()


@pytest.fixture
def unlabelled(spark, tmp_path):
    create_local_df(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.language_id, [None, 3, *range(5, 20), 19, 19, 50]),
        (corpus_pipeline.quality_rules, [None, *range(9, 20), 19, 19, 50]),
        (corpus_pipeline.near_dedup, [0, *range(3, 20), 50]),
    ],
)
def test_filter_stage_keeps_expected_edge_case_rows_unchanged(
    spark, unlabelled, stage, kept
):
    documents = make_edge_case_documents(spark)
    result_df = stage(spark, documents, unlabelled)
    rows = rows_of(result_df)
    assert result_df.dtypes == documents.dtypes and {*rows} <= {*rows_of(documents)}
    assert [row[0] for row in rows] == kept


def test_mixing_stage_upsamples_small_sources_to_epoch_cap(spark, unlabelled):
    mixed_counts = Counter(
        rows_of(
            corpus_pipeline.source_mixing(
                spark, make_edge_case_documents(spark), unlabelled
            )
        )
    )
    small_source_counts = Counter(
        rows_of(
            make_edge_case_documents(spark).where("source IS DISTINCT FROM 'source 0'")
        )
    )
    assert all(
        mixed_counts[row] == 3 * count for row, count in small_source_counts.items()
    )
    assert {
        count for row, count in mixed_counts.items() if row not in small_source_counts
    } == {1}


def test_packing_stage_packs_all_tokens_of_edge_case_rows(spark, unlabelled):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_counts = Counter()
    for id_, text, _, _ in edge_case_rows():
        token_counts[id_] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    pieces = corpus_pipeline.packing(spark, make_edge_case_documents(spark), unlabelled)
    assert dict(pieces.groupBy("doc_id").sum("length").collect()) == token_counts
    assert_contiguous(rows_of(pieces, "sequence_id", "offset", "length"), 2048)


FRESH_SESSION_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import corpus_pipeline, twoarm
spark = twoarm.build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
documents = spark.sql("SELECT id AS doc_id, 'some text' AS text, 'en' AS lang FROM range(9)")
print(corpus_pipeline.STAGES[0][1](spark, documents, "").count())"""


def test_first_stage_runs_without_library_on_worker_pythonpath(tmp_path):
    command = [
        sys.executable,
        "-c",
        FRESH_SESSION_SCRIPT,
        Path(corpus_pipeline.__file__).parent,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    stdout = subprocess.check_output(command, cwd=tmp_path, env=env, timeout=600)
    assert stdout.split()[-1] == b"9"
