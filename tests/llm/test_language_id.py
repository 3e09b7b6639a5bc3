import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SCHEMA,
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import rows_of
from twoarm.frames import create_local_df
from twoarm.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    spectrum_kernel,
    hash_ngrams,
)

LANGUAGES = list(SYLLABLES) * 8
TRAINING_TEXTS = [generate_text(seed, 25, lang) for seed, lang in enumerate(LANGUAGES)]


def reference_kernel(left_texts, right_texts):
    def extract_ngrams(text):
        return {
            text.lower()[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) - n + 1)
        }

    def cosine_similarity(left, right):
        return len(left & right) / max(len(left) * len(right), 1) ** 0.5

    return np.array(
        [
            [
                cosine_similarity(extract_ngrams(a), extract_ngrams(b))
                for b in right_texts
            ]
            for a in left_texts
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (id_, text, lang, "web")
        for id_, (text, lang) in enumerate(zip(TRAINING_TEXTS, LANGUAGES))
    ]
    return fit_language_model(create_local_df(spark, rows, SCHEMA), ridge=0.1)


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["", "a", "ab", "Abab ab", "baba", "да 🍂 да"]
    spectra = hash_ngrams(pa.array(texts), 4)
    assert spectrum_kernel(spectra, spectra) == pytest.approx(
        reference_kernel(texts, texts)
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    unseen_texts = [generate_text(100, 30, lang) for lang in SYLLABLES]
    targets = np.array(LANGUAGES)[:, None] == np.array(model.languages)
    regularized_kernel = reference_kernel(
        TRAINING_TEXTS, TRAINING_TEXTS
    ) + 0.1 * np.eye(len(TRAINING_TEXTS))
    expected = reference_kernel(unseen_texts, TRAINING_TEXTS) @ np.linalg.solve(
        regularized_kernel, targets
    )
    assert model.outputs(pa.array(unseen_texts)) == pytest.approx(expected, abs=0.01)


def test_classifies_300_languages(spark):
    def make_text(language, seed):
        alphabet = [chr(0x4E00 + 8 * language + offset) for offset in range(12)]
        return "".join(random.Random(seed).choices(alphabet, k=60))

    rows = [(n, make_text(n % 300, n), f"l{n % 300}", None) for n in range(1200)]
    model = fit_language_model(create_local_df(spark, rows[:900], SCHEMA))
    predictions = identify_languages(create_local_df(spark, rows[900:], SCHEMA), model)
    assert model.landmarks.count == 600
    assert rows_of(predictions, "doc_id", "lang_pred") == [
        (row[0], row[2]) for row in rows[900:]
    ]


def test_prediction_uses_full_text(spark, model):
    text = "kalo " * 300_000 + generate_text(1, 500, "cc")
    assert (
        identify_languages(make_documents(spark, [text]), model).first().lang_pred
        == "cc"
    )


def test_predicts_language_for_every_edge_case_row(spark, model):
    documents = make_edge_case_documents(spark)
    predictions = identify_languages(documents, model).collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in edge_case_rows()]
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0.0)} == {
        0,
        1,
        2,
        4,
    }
    assert all(
        row.lang_pred == "aa" and 0.9 < row.score <= 1 for row in predictions[9:]
    )

    filtered_df = filter_by_language(documents, fit_language_model(documents))
    assert (
        filtered_df.columns == documents.columns
        and filtered_df.count() == len(predictions) - 4
    )
    assert filter_by_language(documents, model, wanted=["cc"]).isEmpty()


def test_unknown_script_gets_tied_scores_and_is_filtered_out(spark, model):
    documents = make_documents(spark, ["日本語"])
    assert identify_languages(documents, model).first()[1:] == (
        "aa",
        pytest.approx(1 / 3),
    )
    assert filter_by_language(documents, model).isEmpty()


def test_handles_empty_training_and_prediction_input(spark):
    empty_df = make_documents(spark, [])
    empty_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).isEmpty()
    assert rows_of(identify_languages(make_documents(spark, ["abc"]), empty_model)) == [
        (0, "und", 0.0)
    ]
