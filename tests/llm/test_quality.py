import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import rows_of
from twoarm.frames import create_local_df
from twoarm.llm.crf import ChainModel
from twoarm.llm.quality import (
    INITIAL_MODEL,
    QualityRules,
    assess_quality,
    fit_line_model,
    filter_by_quality,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
# Synthetic navigation bar.
NAV_MENU_TEXT = "Home | About | Shop | Contact"


def counts_by_hand(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def score(model, features, labels):
    transition_score = sum(model.transitions[a, b] for a, b in zip(labels, labels[1:]))
    return np.array(labels) @ features @ model.weights + transition_score


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a a a a ", "b\n", "\n", "é|\r\n", "\x1c\u00a0"]
)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_brute_force(texts):
    actual = QualityRules().assess(pa.array(texts)).to_pylist()
    assert [tuple(row.values())[:6] for row in actual] == list(
        map(counts_by_hand, texts)
    )


@pytest.mark.parametrize("length", range(1, 8))
def test_viterbi_and_forward_backward_match_brute_force(length):
    rng = np.random.default_rng(length)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(length, 3))
    labellings = list(product((0, 1), repeat=length))
    scores = np.array([score(model, features, labels) for labels in labellings])
    assert tuple(model.decode(features)) == labellings[scores.argmax()]

    log_partition, expectations = model.expectations(
        features, (np.arange(9) < length)[None]
    )
    assert log_partition == pytest.approx(np.logaddexp.reduce(scores))
    assert expectations[:3] == pytest.approx(
        np.exp(scores - log_partition) @ labellings @ features
    )
    assert expectations[3:].sum() == pytest.approx(length - 1)


def test_fitting_recovers_true_model_parameters():
    rng = np.random.default_rng(0)
    true_model = ChainModel(np.array([1.5, -1.0]), np.array([[0.5, -0.5], [-0.5, 0.5]]))
    sequences = rng.normal(size=(1500, 4, 2))
    labellings = list(product((0, 1), repeat=4))
    labels = []
    for features in sequences:
        potentials = np.exp(
            [score(true_model, features, labelling) for labelling in labellings]
        )
        labels += labellings[
            rng.choice(len(labellings), p=potentials / potentials.sum())
        ]
    initial_model = ChainModel(np.zeros(2), np.zeros((2, 2)))
    fitted_model = initial_model.fitted(
        sequences.reshape(-1, 2), np.array(labels), np.full(1500, 4), 0.01
    )
    assert fitted_model.weights == pytest.approx(true_model.weights, abs=0.15)
    assert fitted_model.transitions == pytest.approx(true_model.transitions, abs=0.15)


def test_content_share_determines_whether_document_is_kept(spark):
    menus = "\n".join(f"Page {number} | Next {number} | Top" for number in range(40))
    texts = [
        f"{NAV_MENU_TEXT}\n\n{generate_text(1, 80)}\n{NAV_MENU_TEXT}",
        f"{generate_text(1, 40)}\n{menus}",
    ]
    article, index_page = assess_quality(make_documents(spark, texts)).collect()
    assert article.is_content == [False, True, True, False] and article.kept
    assert index_page.is_content == [True] + [False] * 40
    assert (
        not index_page.base_failed
        and not index_page.kept
        and 0 < index_page.content_share < 0.5
    )


def test_line_model_learns_new_boilerplate_pattern_from_labels(spark):
    texts = [
        generate_text(id_, 120) if id_ % 2 else generate_text(id_, 120).title()
        for id_ in range(120)
    ]
    documents = make_documents(spark, texts)
    labels = [(id_, id_ % 2) for id_ in range(120)]
    assert filter_by_quality(documents).count() == 120
    rules = QualityRules(
        fit_line_model(documents, create_local_df(spark, labels[:80], LABEL_SCHEMA))
    )
    assert rows_of(assess_quality(documents, rules), "doc_id", "int(kept)") == labels


def test_clean_passages_in_bad_documents_do_not_penalize_templated_or_short_good_documents(
    spark,
):
    boilerplate = "Thank you for visiting our friendly little site."

    def make_text(id_):
        body = generate_text(id_, 25 + id_ % 5 * 20)
        noise = generate_text(-id_, 200).replace(" ", " | ")
        return (
            f"{boilerplate}\n{body}\n{boilerplate}!"
            if id_ % 2
            else f"{boilerplate}\n{noise}\n{body}"
        )

    short_line_texts = [
        generate_text(seed, 30).replace(". ", ".\n") for seed in range(1000, 1020)
    ]
    documents = make_documents(spark, [*map(make_text, range(300)), *short_line_texts])
    labels = [(id_, int(id_ % 2 or id_ >= 300)) for id_ in range(320)]
    rules = QualityRules(
        fit_line_model(documents, create_local_df(spark, labels[100:310], LABEL_SCHEMA))
    )
    assert rows_of(assess_quality(documents, rules), "doc_id", "int(kept)") == labels


def test_handles_edge_case_rows_and_invalid_labels(spark):
    documents = make_edge_case_documents(spark)
    labels = [
        (None, 1),
        (3, None),
        (4, 7),
        (9, 1),
        *((id_, int(id_ > 8)) for id_ in range(20)),
    ]
    rules = QualityRules(
        fit_line_model(documents, create_local_df(spark, labels, LABEL_SCHEMA))
    )
    actual = assess_quality(documents, rules).collect()
    assert [row[:7] for row in actual] == [
        (r[0], *counts_by_hand(r[1] or "")) for r in edge_case_rows()
    ]
    filtered_df = filter_by_quality(documents, rules)
    assert (
        filtered_df.columns == documents.columns
        and filtered_df.count() == len(actual) - 9
    )


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        fit_line_model(empty_df, create_local_df(spark, [], LABEL_SCHEMA))
        is INITIAL_MODEL
    )
    assert assess_quality(empty_df).isEmpty()


def test_decode_breaks_ties_as_content():
    zero_model = ChainModel(np.zeros(1), np.zeros((2, 2)))
    assert zero_model.decode(np.ones((3, 1))) == [True] * 3
