"""The insults and their obfuscated spellings are synthetic test data."""

import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import rows_of
from twoarm.frames import create_local_df
from twoarm.llm.folding import deobfuscate_words
from twoarm.llm.toxicity import Lexicon, Matcher, fit_lexicon, score_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!",
        "1d10t",
        "id!0t$$$",
        "іdіоt",
        "ＩＤＩＯＴ",
        "id\u200biot",
        "𝐢𝐝𝐢𝐨𝐭",
        "i\u0336diot",
    ],
)
def test_normalizes_obfuscated_spellings(text):
    assert deobfuscate_words(f"an {text}, 455 é") == ["an", "idiot", "455", "é"]


@given(
    st.lists(
        st.sampled_from(["trash", "trashy", "can", "the", "go", "away", "ashtray"])
    )
)
def test_matcher_agrees_with_naive_search(words):
    def find_positions(phrase):
        tokens = phrase.split()
        return [i for i in range(len(words)) if words[i : i + len(tokens)] == tokens]

    excluded_positions = {
        *find_positions("trash can"),
        *(i + 1 for i in find_positions("the trash")),
    }
    counts = {
        "trash": len(set(find_positions("trash")) - excluded_positions),
        "trash*": len(find_positions("trashy")),
        "go away": len(find_positions("go away")),
    }
    expected = {
        term: count * 100 / (len(words) + 100)
        for term, count in counts.items()
        if count
    }
    matcher = Matcher([*counts, "ash", ""], ["trash can", "the trash"])
    assert matcher.rates(",\n ".join(words)) == expected


@pytest.mark.parametrize(
    "text, terms",
    [
        ("@idiot go", ["idiot"]),
        ("stupid!idiot", ["idiot", "stupid"]),
        ("idiot1", ["idiot"]),
        ("@1d10t$$$", ["idiot"]),
        ("you a$$", ["ass"]),
        ("ki11 yourself", ["kill yourself"]),
        ("k!l1 yourse1f", ["kill yourself"]),
        ("kill! yourself", ["kill yourself"]),
        ("cl@ss a55ist 455 idiotic", []),
    ],
)
def test_symbols_match_as_both_letters_and_word_boundaries(text, terms):
    assert (
        list(Matcher(["ass", "idiot", "kill yourself", "stupid"], []).rates(text))
        == terms
    )


def test_raw_text_scores_match_regex_reference(spark):
    patterns = {"loser": "[li1!][oо0][s5$][e3]r", "scum": "[s5$][cс]um"}
    vocabulary = (
        "loser LOSER 1o5er lоser $cum сscum sсum closer scummy pond ok 5".split()
    )
    rng = random.Random(0)
    lexicon = Lexicon({"loser": 1.5, "scum": 0.7}, ("pond scum",), -2.0)
    word_lists = [rng.choices(vocabulary, k=rng.randrange(12)) for _ in range(200)]
    texts = [
        "".join(word + rng.choice([" ", ", ", ".\n", "-"]) for word in words)
        for words in word_lists
    ]

    def reference_score(words):
        line = re.sub(f"pond {patterns['scum']}(?= |$)", "", " ".join(words).lower())
        term_matches = {
            term: re.findall(f" {pattern}(?= )", f" {line} ")
            for term, pattern in patterns.items()
        }
        weight = sum(
            lexicon.weights[term] * len(matches)
            for term, matches in term_matches.items()
        )
        return 1 / (1 + math.exp(2 - weight * 100 / (len(words) + 100)))

    scores = rows_of(
        score_toxicity(make_documents(spark, texts), lexicon), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference_score, word_lists))
    )


def test_toxicity_threshold_is_inclusive(spark):
    scored_df = score_toxicity(make_documents(spark, ["word"]), Lexicon(bias=0.0))
    assert rows_of(scored_df, "score", "predicted") == [(0.5, 1)]


def test_scores_depend_on_weights_length_and_exceptions(spark):
    texts = [
        "you 1oser, you m0r0n",
        "loser moron " + "word " * 5000,
        "an idiot-proof plan",
    ]
    lexicon = Lexicon({"loser": 3.0, "moron": 2.0, "idiot": 9.0}, bias=-4.0)
    short, long, harmless = score_toxicity(
        make_documents(spark, texts), lexicon
    ).collect()
    assert short.score == pytest.approx(1 / (1 + math.exp(4 - 500 / 104)))
    assert (short.predicted, long.predicted, harmless.predicted) == (1, 0, 0)
    assert (short.terms, long.terms, harmless.terms) == (
        ["loser", "moron"],
        ["loser", "moron"],
        [],
    )


def test_learned_words_and_stems_generalize_to_unseen_documents(spark):
    def make_text(doc_id):
        insults = [
            "blorf blorf",
            f"zugg{generate_text(doc_id, 1)} zugg{generate_text(-doc_id, 1)}",
            "",
            "",
        ]
        return f"{generate_text(doc_id, 80)} zugg {insults[doc_id % 4]}"

    documents = make_documents(spark, map(make_text, range(400)))
    labels = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(400)]
    lexicon = fit_lexicon(documents, create_local_df(spark, labels[:300], LABEL_SCHEMA))
    assert {"blorf", "zugg*"} <= lexicon.weights.keys()
    assert rows_of(score_toxicity(documents, lexicon), "doc_id", "predicted") == labels


def test_handles_edge_case_rows_and_invalid_labels(spark):
    documents = make_edge_case_documents(spark)
    labels = [
        (None, 1),
        (0, 1),
        (1, 1),
        (1, 1),
        (2, None),
        (3, 7),
        *((n, 0) for n in range(20)),
    ]
    scored_df = score_toxicity(
        documents, fit_lexicon(documents, create_local_df(spark, labels, LABEL_SCHEMA))
    )
    assert [(row.doc_id, row.predicted) for row in scored_df.collect()] == [
        (row[0], 0) for row in edge_case_rows()
    ]
    assert scored_df.filter("score > 0 AND score < 0.5").count() == len(
        edge_case_rows()
    )


def test_detects_insults_at_end_of_long_text(spark):
    text = "word " * 300_000 + "idiot " * 3000
    assert score_toxicity(make_documents(spark, [text])).first().predicted == 1


def test_handles_empty_tables_and_empty_lexicon(spark):
    empty_df = make_documents(spark, [])
    assert fit_lexicon(empty_df, create_local_df(spark, [], LABEL_SCHEMA)) == Lexicon()
    assert score_toxicity(empty_df).isEmpty()
    assert (
        score_toxicity(make_documents(spark, ["idiot"]), Lexicon({}, ()))
        .first()
        .predicted
        == 0
    )
