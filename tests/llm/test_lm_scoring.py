import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, rows_of
from twoarm.llm.exchange import Exchange
from twoarm.llm.lm_scoring import _unique_with_inverse, cross_entropy_difference
from twoarm.llm.varints import encode_deltas, decode_deltas
from twoarm.scratch import distribute_package


def reference_scores(rows, order, prior_weight):
    """Compute cross-entropy scores by brute force for ``(doc_id, text, in_target)`` rows."""
    tokenized_docs = [
        re.findall("[^ \t-\r]+", pc.utf8_lower(text or "").as_py())
        for _, text, _ in rows
    ]
    word_counts = Counter(
        word for words, row in zip(tokenized_docs, rows) if row[2] for word in words
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def extract_ngrams(words):
        tokens = (
            [" start"] * order
            + [w if w in vocabulary else " other" for w in words]
            + [" end"]
        )
        return [
            [(tuple(tokens[i - n : i]), tokens[i]) for n in range(order)]
            for i in range(order, len(tokens))
        ]

    def count_ngrams(words):
        return Counter(
            key
            for ngrams in extract_ngrams(words)
            for ngram in ngrams
            for key in (ngram, (ngram[0], None))
        )

    def compute_loss(words, model_counts, held_out_counts):
        total = 0.0
        for ngrams in extract_ngrams(words):
            probability = 1 / (len(vocabulary) + 2)
            for ngram in ngrams:
                context = (ngram[0], None)
                probability = (
                    model_counts[ngram]
                    - held_out_counts[ngram]
                    + prior_weight * probability
                )
                probability /= (
                    model_counts[context] - held_out_counts[context] + prior_weight
                )
            total -= math.log2(probability)
        return total / (len(words) + 1)

    target, background = Counter(), Counter()
    for words, (_, _, in_target) in zip(tokenized_docs, rows):
        background.update(count_ngrams(words))
        target.update(count_ngrams(words) if in_target else ())
    for words, (id_, _, in_target) in zip(tokenized_docs, rows):
        doc_counts = count_ngrams(words)
        losses = compute_loss(
            words, target, doc_counts if in_target else Counter()
        ), compute_loss(words, background, doc_counts)
        yield id_, len(words) + 1, *losses, losses[0] - losses[1]


@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1), min_size=1).map(sorted), min_size=1)
)
def test_delta_encoding_round_trips(lists):
    values = sum(lists, [])
    lengths = list(map(len, lists))
    decoded = decode_deltas(encode_deltas(np.array(values), np.array(lengths)))
    assert [part.tolist() for part in decoded] == [values, lengths]


@given(st.lists(st.integers(0, 2**63 - 1)), st.integers(0, 63))
def test_unique_with_inverse_matches_numpy_for_any_bit_width(values, shift):
    values = np.array(values * 2, np.int64) >> shift
    np.testing.assert_equal(
        _unique_with_inverse(values), np.unique(values, return_inverse=True)
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_on_edge_case_rows(spark, order):
    scored_df = cross_entropy_difference(
        make_edge_case_documents(spark), expr("doc_id % 2 = 0"), order, 5.0
    )
    rows = [
        (id_, text, id_ is not None and id_ % 2 == 0)
        for id_, text, _, _ in edge_case_rows()
    ]
    assert_same_rows(rows_of(scored_df), reference_scores(rows, order, 5.0))


def test_unseen_in_domain_text_scores_lower_than_out_of_domain_text(spark):
    documents = make_documents(
        spark, [generate_text(n, 200, "aa" if n < 30 else "bb") for n in range(60)]
    )
    scored_df = cross_entropy_difference(documents, expr("doc_id < 20"))
    scores = dict(rows_of(scored_df, "doc_id", "score"))
    assert max(scores[id_] for id_ in range(20, 30)) < min(
        scores[id_] for id_ in range(30, 60)
    )


def test_vocabulary_includes_words_seen_twice_in_large_target(spark):
    num_filler_words = 2_100_000
    texts = ["a " * num_filler_words, "rare Rare once", "rare", "once", "never"]
    scored_df = cross_entropy_difference(
        make_documents(spark, texts), expr("doc_id < 2"), order=1
    )
    losses = dict(rows_of(scored_df, "doc_id", "target_loss"))

    def expected_loss(count):
        return -math.log2((count + 1000 / 4) / (num_filler_words + 5 + 1000))

    assert losses[2] == pytest.approx(expected_loss(2), rel=1e-12)
    assert (
        losses[3]
        == losses[4]
        == pytest.approx((expected_loss(1) + expected_loss(2)) / 2, rel=1e-12)
    )


def test_high_order_ngrams_with_large_vocabulary_match_brute_force_across_blocks(
    strained_spark,
):
    word_ids = np.random.default_rng(0).integers(0, 4000, (40, 200))
    texts = [" ".join(f"w{word_id}" for word_id in word_ids[i % 40]) for i in range(60)]
    documents = make_documents(strained_spark, texts).repartition(7)
    scored_df = cross_entropy_difference(documents, expr("doc_id % 3 > 0"), 6, 5.0)
    rows = [(id_, text, id_ % 3 > 0) for id_, text in enumerate(texts)]
    assert_same_rows(rows_of(scored_df), reference_scores(rows, 6, 5.0))


@pytest.mark.parametrize("order, fan_in", [(1, 3), (3, 2)])
def test_tree_aggregated_counts_match_brute_force(spark, order, fan_in):
    texts = [None, "", *(generate_text(i % 20, 60, "aa") for i in range(30))]
    documents = make_documents(spark, texts).repartition(6)
    scored_df = cross_entropy_difference(
        documents, expr("doc_id % 3 > 0"), order, 5.0, 2, fan_in
    )
    rows = [(id_, text, id_ % 3 > 0) for id_, text in enumerate(texts)]
    assert_same_rows(rows_of(scored_df), reference_scores(rows, order, 5.0))


def test_exchange_limits_fan_in_per_group(spark):
    def merge_requests(requests):
        max_fan_in = max(len(requests), pc.max(requests["most"]).as_py())
        return {"uses": [pc.sum(requests["uses"]).as_py()], "most": [max_fan_in]}

    def fan_out_response(requests, response):
        repeated_columns = {
            name: pa.repeat(response[name][0], len(requests))
            for name in ("uses", "most")
        }
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], **repeated_columns}
        )

    distribute_package(spark)
    requests_df = spark.range(5000).selectExpr(
        "id AS block", "0L AS shard", "1L uses", "0L most"
    )
    schema = requests_df.schema.toNullable().toDDL()
    exchange = Exchange(
        schema,
        lambda requests: fan_out_response(requests, merge_requests(requests)),
        merge_requests,
        fan_out_response,
    )
    responses_df = exchange.ask(requests_df, 5000, fan_in=100)
    ((total_count, max_fan_in, num_responses),) = (
        responses_df.groupBy("uses", "most").count().collect()
    )
    assert total_count == num_responses == 5000 and max_fan_in < 150


def test_handles_blocks_with_no_words(spark):
    scored_df = cross_entropy_difference(make_documents(spark, [" ", None]), lit(True))
    assert_same_rows(
        rows_of(scored_df),
        reference_scores([(0, " ", True), (1, None, True)], 2, 1000.0),
    )


def test_handles_empty_target_and_empty_input(spark):
    documents = make_documents(spark, ["a b", None])
    assert (
        rows_of(cross_entropy_difference(documents, lit(False)), "target_loss")
        == [(1.0,)] * 2
    )
    assert cross_entropy_difference(documents.limit(0), lit(True)).isEmpty()
