"""Identify languages with a string kernel and kernel ridge regression.

Follows Ionescu, Popescu and Cahill, "Can characters reveal your native language?" (2014), with the
Nyström approximation. The blended-spectrum presence kernel counts the character n-grams, up to a
maximum length, that two texts share. It is normalized so that a text's self-similarity is 1.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from twoarm.frames import sum_columns
from twoarm.llm.arrays import (
    ItemSets,
    to_list_array,
    segment_ids,
    sorted_distinct,
    to_struct_array,
)
from twoarm.llm.rows import stratified_sample
from twoarm.llm.texts import (
    TEXTS_PER_CHUNK,
    code_points,
    apply_text_udf,
    runs,
    sanitized_text,
)
from twoarm.scratch import distribute_package

UNDETERMINED = "und"

# The n-gram hash and text index are packed into 32 bits. The 22-bit hash bounds the model size.
_TEXT_INDEX_BITS = (TEXTS_PER_CHUNK - 1).bit_length()
_TEXT_INDEX_MASK = np.uint32(2**_TEXT_INDEX_BITS - 1)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_MAX_LANDMARK_CHARS = 20_000
_LANDMARKS_PER_LANGUAGE = 2
_MAX_PRECOMPUTED_WEIGHTS = 2**22
_MIN_OUTPUT = 1e-12
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest language classifier with one regression per language.

    A prediction is ``presence(text) @ presence(landmarks).T @ coefficients``. The product of the
    last two factors is precomputed, giving one row of ``weights`` per landmark n-gram in
    ``ngrams``. With many languages that product is larger than its factors, so the model stores
    the ``landmarks`` instead, with one row of ``weights`` each. Both forms give the same outputs.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    ngrams: np.ndarray
    weights: np.ndarray
    landmarks: ItemSets | None = None

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return regression outputs per text and language: near 1 for a match, otherwise near 0."""
        ngram_sets = hash_ngrams(texts, self.longest_ngram)
        if self.landmarks is not None:
            return (
                ngram_sets.overlaps(self.landmarks)
                @ self.weights
                / _l2_norms(ngram_sets)[:, None]
            )
        return (
            ngram_sets.times(self.ngrams, self.weights) / _l2_norms(ngram_sets)[:, None]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language, scored by its share of the sum of positive outputs."""
        has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN))
        clipped_outputs = self.outputs(texts).clip(_MIN_OUTPUT) * has_letter[:, None]
        outputs = np.column_stack([np.zeros(len(texts)), clipped_outputs])
        score = outputs.max(1) / outputs.sum(1).clip(_MIN_OUTPUT)
        labels = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(lang_pred=labels.take(outputs.argmax(1)), score=score)


def fit_language_model(
    documents: DataFrame,
    rows_per_language: int = 1000,
    num_landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of at most ``rows_per_language`` documents per language.

    ``doc_id`` is used only for sampling. Landmarks are distributed evenly across languages, and
    ``num_landmarks`` is increased if any language would get fewer than two. Texts over 20,000
    characters inflate the model, so they are selected as landmarks last within their language.

    Rows with a null id, language or text, or without any letters, are ignored. If there are no
    training rows, the model predicts ``und`` for every text.
    """
    distribute_package(documents.sparkSession)
    sample = stratified_sample(documents, documents, "lang", rows_per_language)
    sample = sample.select("label", "place", sanitized_text()).filter(
        col("text").rlike(_LETTER_PATTERN)
    )
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (), longest_ngram, np.zeros(0, np.uint32), np.zeros((0, 0))
        )
    basis_size = max(num_landmarks, _LANDMARKS_PER_LANGUAGE * len(languages))
    basis = _select_landmark_ngrams(sample, basis_size, longest_ngram)
    normal_equations = _compute_normal_equations(
        sample, basis, languages, longest_ngram
    )
    lhs = normal_equations[:, : basis.count] + ridge * spectrum_kernel(basis, basis)
    coefficients = np.linalg.lstsq(
        lhs, normal_equations[:, basis.count :], rcond=1e-10
    )[0]
    landmark_weights = coefficients / _l2_norms(basis)[:, None]
    ngrams, ngram_indices = np.unique(basis.items, return_inverse=True)
    if len(ngrams) * len(languages) > _MAX_PRECOMPUTED_WEIGHTS:
        return LanguageModel(
            languages, longest_ngram, ngrams[:0], landmark_weights, basis
        )
    weights = [
        np.bincount(ngram_indices, column[basis.owners])
        for column in landmark_weights.T
    ]
    return LanguageModel(languages, longest_ngram, ngrams, np.column_stack(weights))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] per row, using only its text.

    Null texts and texts without letters get ``und`` with score 0. Ties resolve to the first
    language in code point order. Long texts are not truncated, duplicate rows get identical
    results, null ids are passed through, other columns are ignored, and empty input yields no rows.
    """
    predictions = documents.select(
        "doc_id", _prediction_column(documents, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows, unchanged, scoring at least ``min_score`` in a ``wanted`` language (default: any)."""
    prediction = _prediction_column(documents, model)
    languages = list(model.languages if wanted is None else wanted)
    return documents.filter(
        prediction.lang_pred.isin(languages) & (prediction.score >= min_score)
    )


def hash_ngrams(texts: pa.Array, longest_ngram: int) -> ItemSets:
    """Hash the n-grams, up to length ``longest_ngram``, of each lowercased text in one chunk."""
    characters, lengths = code_points(pc.utf8_lower(texts))
    text_ids = segment_ids(lengths).astype(np.uint32)
    hashes = np.ones(len(characters) + 1, np.uint32)
    entries_by_length = []
    for offset in range(longest_ngram):
        hashes = (hashes[:-1] + characters[offset:]) * _GOLDEN_RATIO
        hashes = (hashes ^ (hashes >> 15)) * _GOLDEN_RATIO
        within_text = text_ids[: len(hashes)] == text_ids[offset:]
        entries_by_length.append(
            sorted_distinct(
                (hashes & ~_TEXT_INDEX_MASK | text_ids[offset:])[within_text]
            )
        )
    entries = sorted_distinct(np.concatenate(entries_by_length))
    return ItemSets(entries >> _TEXT_INDEX_BITS, entries & _TEXT_INDEX_MASK, len(texts))


def spectrum_kernel(left: ItemSets, right: ItemSets) -> np.ndarray:
    """Return the normalized kernel matrix between two collections of n-gram sets."""
    return left.overlaps(right) / np.outer(_l2_norms(left), _l2_norms(right))


def _l2_norms(ngram_sets: ItemSets) -> np.ndarray:
    return np.sqrt(np.maximum(ngram_sets.sizes(), 1))


def _prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    return apply_text_udf(
        documents.sparkSession, model.predict, "lang_pred string, score double"
    )


def _select_landmark_ngrams(
    sample: DataFrame, num_landmarks: int, longest_ngram: int
) -> ItemSets:
    """Select landmarks round-robin across languages and collect only their hashed n-grams."""

    def hash_to_lists(texts: pa.Array) -> pa.Array:
        ngram_sets = hash_ngrams(texts, longest_ngram)
        return to_list_array(
            ngram_sets.items[np.argsort(ngram_sets.owners)].astype(np.int32),
            ngram_sets.sizes(),
        )

    window_spec = (
        f"PARTITION BY label ORDER BY length(text) > {_MAX_LANDMARK_CHARS}, place"
    )
    ranked = sample.selectExpr("*", f"row_number() OVER ({window_spec}) AS turn")
    ngrams_col = apply_text_udf(sample.sparkSession, hash_to_lists, "array<int>")
    (ngram_lists,) = (
        ranked.orderBy("turn", "label")
        .limit(num_landmarks)
        .select(ngrams_col)
        .toArrow()
        .columns
    )
    hashes = pc.list_flatten(ngram_lists).to_numpy().astype(np.uint32)
    text_ids = segment_ids(pc.list_value_length(ngram_lists).to_numpy())
    sort_order = np.argsort(hashes)
    return ItemSets(
        hashes[sort_order], text_ids[sort_order].astype(np.uint32), len(ngram_lists)
    )


def _compute_normal_equations(
    sample: DataFrame, basis: ItemSets, languages: tuple[str, ...], longest_ngram: int
) -> np.ndarray:
    """Compute ``K.T @ [K, Y]`` for the sample-to-landmark kernel ``K`` and one-hot labels ``Y``."""
    shape = (basis.count, basis.count + len(languages))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in runs(batch["text"]):
                kernel = spectrum_kernel(
                    hash_ngrams(batch["text"][chunk], longest_ngram), basis
                )
                label_indices = pc.index_in(
                    batch["label"][chunk], pa.array(languages)
                ).to_numpy()
                total += kernel.T @ np.hstack(
                    [kernel, np.eye(len(languages))[label_indices]]
                )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = sample.mapInArrow(aggregate_partition, "cell bigint, value double")
    cells = (
        partial_sums.groupBy("cell")
        .agg(*sum_columns("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["value"].to_numpy().reshape(shape)
