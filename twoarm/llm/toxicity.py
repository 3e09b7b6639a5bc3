"""Score toxicity with a weighted lexicon, matched in a single pass using Aho-Corasick.

A term is a word, a phrase, or a stem followed by the wildcard ``*``, which matches any longer word
with that prefix. Terms and texts are normalized identically, so obfuscated spellings also match.
Digits and symbols are interpreted both as the letters they resemble and as word boundaries.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from twoarm.frames import iter_sorted_rows, named, sum_columns
from twoarm.llm.arrays import logistic, segment_ids
from twoarm.llm.folding import (
    SUBSTITUTE_SYMBOLS,
    split_on_substitutes,
    deobfuscate_words,
    normalize_words,
    to_skeleton,
)
from twoarm.llm.rows import stratified_sample
from twoarm.llm.texts import apply_text_udf
from twoarm.scratch import materialize

# Common English insults that seed the lexicon before training.
INSULTS = (
    "asshole",
    "bastard",
    "cretin",
    "idiot",
    "idiot*",
    "imbecile",
    "kill yourself",
    "loser",
    "moron",
    "moron*",
    "scum",
    "scumbag",
    "stupid",
)
# Allowlist of harmless phrases containing a word that is an insult on its own.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

_INITIAL_WEIGHT = 8.0
_MIN_WEIGHT = 0.25
_RATE_BASE_WORDS = 100
_SHORTEST_STEM, _LONGEST_STEM = 3, 10
_WORD_CONTINUATION = re.compile(f"[{re.escape(SUBSTITUTE_SYMBOLS)}]*+[^ ]")
_MIN_LIKELIHOOD_RATIO = 10
_EXPECTED_FALSE_POSITIVES = 0.1
_PRIOR_PRECISION = 0.01
_SWEEPS = 60


@dataclass(frozen=True)
class Lexicon:
    """A linear model whose log-odds are ``bias`` plus the weighted match rates per 100 words.

    Rates are smoothed by adding 100 to each word count, which bounds the effect of a single match
    in a very short text. Matches inside an exception phrase are ignored.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, _INITIAL_WEIGHT)
    )
    exceptions: tuple[str, ...] = HARMLESS_PHRASES
    bias: float = -4.0


class Matcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        entries_by_pattern: dict[str, list[tuple[str | None, bool, bool]]] = {}
        for phrase, term in [
            *((term, term) for term in terms),
            *((e, None) for e in exceptions),
        ]:
            if normalized := " ".join(deobfuscate_words(phrase)):
                entry = term, phrase.endswith("*"), _has_letter(normalized)
                entries_by_pattern.setdefault(to_skeleton(normalized), []).append(entry)
        self._automaton = ahocorasick.Automaton()
        for pattern, entries in entries_by_pattern.items():
            self._automaton.add_word(pattern, (len(pattern), entries))
        self._automaton.make_automaton()

    def rates(self, text: str) -> dict[str, float]:
        """Return each matched term's rate per 100 words, taking the maximum over text variants."""
        words, counts = normalize_words(text), Counter()
        normalized = " ".join(words)
        for variant in (
            {normalized, split_on_substitutes(normalized)} if self._automaton else ()
        ):
            counts |= self._count(f" {variant} ")
        length = len(words) + _RATE_BASE_WORDS
        return {
            term: count * _RATE_BASE_WORDS / length
            for term, count in sorted(counts.items())
        }

    def _count(self, text: str) -> Counter:
        """Count matches that are not preceded by a letter or, except for stems, followed by one."""
        matches = [
            (end - length, -end, term is not None, term)
            for end, (length, entries) in self._automaton.iter(to_skeleton(text))
            if not text[end - length].isalpha()
            for term, is_stem, has_letter in entries
            if (
                _WORD_CONTINUATION.match(text, end + 1)
                if is_stem
                else not text[end + 1].isalpha()
            )
            and has_letter == _has_letter(text[end - length + 1 : end + 1])
        ]
        # Sort so that each exception phrase precedes every match it contains.
        matches.sort(key=lambda match: match[:3])
        counts, exception_end = Counter(), -1
        for _, negative_end, is_term, term in matches:
            if not is_term:
                exception_end = max(exception_end, -negative_end)
            elif -negative_end > exception_end:
                counts[term] += 1
        return counts


def score_toxicity(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1], ``predicted`` and the matched ``terms`` per row.

    ``predicted`` is 1 when the score is at least 0.5. Null or empty texts score the same as texts
    with no matches. Long texts are not truncated, duplicate rows get identical results, null ids
    are passed through, other columns are ignored, and empty input returns no rows.
    """
    matcher = Matcher(lexicon.weights, lexicon.exceptions)
    arrow_type = pa.struct({"score": pa.float64(), "terms": pa.list_(pa.string())})

    def score_text(text: str) -> tuple[float, list[str]]:
        rates = matcher.rates(text)
        weighted_sum = sum(lexicon.weights[term] * rate for term, rate in rates.items())
        return logistic(lexicon.bias + weighted_sum), sorted(rates)

    result_col = apply_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(
            [score_text(text) for text in texts.to_pylist()], arrow_type
        ),
        "score double, terms array<string>",
    )
    return documents.select("doc_id", result_col.alias("judged")).selectExpr(
        "doc_id",
        "judged.score",
        "int(judged.score >= 0.5) AS predicted",
        "judged.terms",
    )


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    initial_lexicon: Lexicon = Lexicon(),
    rows_per_label: int = 4000,
) -> Lexicon:
    """Extend a lexicon and refit its weights from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Samples at most ``rows_per_label`` documents per label. Words and stems that are significantly
    overrepresented in toxic documents are added as terms, and logistic regression fits
    non-negative term weights. Null and other labels are ignored. Returns ``initial_lexicon``
    unchanged unless both labels occur.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sample = stratified_sample(documents, valid_labels, "toxic", rows_per_label)
    if sample.select("label").distinct().count() < 2:
        return initial_lexicon
    prior = dict.fromkeys(_select_significant_terms(sample), 0.0) | dict(
        initial_lexicon.weights
    )
    term_ids = {term: index for index, term in enumerate(prior)}
    matcher = Matcher(prior, initial_lexicon.exceptions)
    arrow_type = pa.list_(pa.struct({"term": pa.int64(), "rate": pa.float64()}))

    def extract_features(texts: pa.Array) -> pa.Array:
        rates = (matcher.rates(text).items() for text in texts.to_pylist())
        return pa.array(
            [[(term_ids[term], rate) for term, rate in row] for row in rates],
            arrow_type,
        )

    features = apply_text_udf(
        sample.sparkSession,
        extract_features,
        "array<struct<term: bigint, rate: double>>",
    )
    rows = sample.select("label", "place", features.alias("found")).toArrow()
    rows = rows.sort_by([("label", "ascending"), ("place", "ascending")])
    *weights, bias = _fit_logistic_regression(
        rows, np.array([*prior.values(), initial_lexicon.bias])
    ).tolist()
    term_weights = zip(prior, weights, strict=True)
    pruned_weights = {
        term: weight for term, weight in term_weights if weight >= _MIN_WEIGHT
    }
    return replace(initial_lexicon, weights=pruned_weights, bias=bias)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _select_significant_terms(sample: DataFrame) -> list[str]:
    """Select words and stems overrepresented in toxic texts, using a likelihood-ratio test."""

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        word_sets = [set(deobfuscate_words(text)) for text in texts.to_pylist()]
        return pa.array(word_sets, pa.list_(pa.string()))

    words = explode(
        apply_text_udf(sample.sparkSession, extract_distinct_words, "array<string>")
    )
    word_counts = materialize(
        sample.select("label", words.alias("word"))
        .groupBy("word")
        .agg(*named(toxic="sum(label)", uses="count(*)"))
    )
    toxic_count, total_count, vocab_size = word_counts.selectExpr(
        "sum(toxic)", "sum(uses)", "count(*)"
    ).first()
    if not toxic_count or toxic_count == total_count:
        return []
    base_rate = toxic_count / total_count
    stem_lengths = (
        f"filter(sequence({_SHORTEST_STEM}, {_LONGEST_STEM}), n -> n < length(word))"
    )
    terms = f"explode(array_append(transform({stem_lengths}, n -> left(word, n) || '*'), word)) AS term"
    log_likelihood_ratio = f"""toxic * ln(toxic / uses / {base_rate}D)
        + coalesce((uses - toxic) * ln((1 - toxic / uses) / {1 - base_rate}D), 0) AS evidence"""
    candidates = (
        word_counts.selectExpr(terms, "toxic", "uses")
        .groupBy("term")
        .agg(*sum_columns("toxic", "uses"))
        .filter(
            col("toxic") / base_rate
            > _MIN_LIKELIHOOD_RATIO * expr("uses - toxic") / (1 - base_rate)
        )
        .selectExpr("term", log_likelihood_ratio)
        .filter(col("evidence") > math.log(vocab_size / _EXPECTED_FALSE_POSITIVES))
        .selectExpr(
            "-evidence AS doubt", "-length(replace(term, '*')) AS shortness", "term"
        )
    )
    # When a stem covers a longer term, keep only the more significant of the two.
    selected, covering_stems = {}, set()
    for _, _, term in iter_sorted_rows(candidates):
        stems = {
            f"{term[:length]}*" for length in range(min(len(term), _LONGEST_STEM + 1))
        }
        if term not in covering_stems and not any(stem in selected for stem in stems):
            selected[term] = None
            covering_stems |= stems
    return list(selected)


def _fit_logistic_regression(rows: pa.Table, prior: np.ndarray) -> np.ndarray:
    """Fit by coordinate descent, L2-regularized towards ``prior``. The bias is the last element."""
    labels = rows["label"].to_numpy()
    entries = pc.list_flatten(rows["found"]).combine_chunks()
    row_ids = segment_ids(pc.list_value_length(rows["found"]).to_numpy())
    term_ids, rates = (entries.field(name).to_numpy() for name in ("term", "rate"))
    term_ends = np.bincount(term_ids, minlength=len(prior) - 1).cumsum()
    indices_by_term = np.split(np.argsort(term_ids, kind="stable"), term_ends)[:-1]
    columns = [(row_ids[indices], rates[indices], 0.0) for indices in indices_by_term]
    columns.append((np.arange(len(labels)), np.ones(len(labels)), -np.inf))
    weights = prior.copy()
    logits = prior[-1] + np.bincount(row_ids, prior[term_ids] * rates, len(labels))
    for _ in range(_SWEEPS):
        for j, (nonzero_rows, values, lower_bound) in enumerate(columns):
            probs = logistic(logits[nonzero_rows])
            prior_gradient = _PRIOR_PRECISION * (prior[j] - weights[j])
            curvature = values**2 @ (probs * (1 - probs)) + _PRIOR_PRECISION
            step = np.clip(
                (values @ (labels[nonzero_rows] - probs) + prior_gradient) / curvature,
                -1,
                1,
            )
            step = max(step, lower_bound - weights[j])
            weights[j] += step
            logits[nonzero_rows] += step * values
    return weights
