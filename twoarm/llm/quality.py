"""Filter documents by quality, using a linear-chain CRF to label lines content or boilerplate."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_distinct,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from twoarm.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    segment_sums,
)
from twoarm.llm.crf import ChainModel
from twoarm.llm.lines import Lines
from twoarm.llm.rows import stratified_sample
from twoarm.llm.texts import apply_text_udf
from twoarm.scratch import materialize

# Line feature weights before training. Positive values favour the content label.
INITIAL_WEIGHTS = {
    "constant": 2.5,
    "shortness": -3.5,
    "short_frame": -1.0,
    "ends_sentence": 1.5,
    "marks": -6.0,
    "capitals": -4.0,
    "digits": -3.0,
    "echoed_words": -8.0,
    "repeated_words": -2.0,
    "is_duplicate": -3.0,
}
INITIAL_MODEL = ChainModel(np.array(list(INITIAL_WEIGHTS.values())), np.eye(2) / 2)

_LINES_PER_CHAIN = 16
_MIN_BOILERPLATE_TEXTS = 3
_MAX_BOILERPLATE_LINE_LENGTH = 120
_CONFIDENT_LOG_ODDS = 2.0
_PRIOR_PRECISION = 0.1
_ASSESSMENT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, kept boolean, content_share double,
    is_content array<boolean>"""
_LINES_SCHEMA = "array<struct<line: string, size: bigint, features: array<double>>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on word count and repetition (the base rules) and on the content ratio."""

    model: ChainModel = INITIAL_MODEL
    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5

    def assess(self, texts: pa.Array) -> pa.StructArray:
        lines = Lines.of(texts)
        features = _feature_matrix(lines)
        chains = (
            features[start:end]
            for start, end in pairwise(lengths_to_offsets(lines.per_text))
        )
        is_content = np.array(
            [flag for chain in chains for flag in self.model.decode(chain)], bool
        )
        totals = {
            name: segment_sums(count, lines.per_text)
            for name, count in lines.counts.items()
        }
        content_chars = segment_sums(
            lines.counts["word_chars"] * is_content, lines.per_text
        )
        content_share = content_chars / np.maximum(totals["word_chars"], 1)
        is_repetitive = (
            100 * totals["n_repeat_words"] > self.max_repeat_percent * totals["n_words"]
        )
        base_failed = (totals["n_words"] < self.min_words) | is_repetitive
        return to_struct_array(
            **totals,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= self.min_content_share),
            content_share=content_share,
            is_content=to_list_array(is_content, lines.per_text),
        )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics and a ``kept`` flag for each row.

    Words are split on ASCII whitespace and lines on line feeds. The metrics are:

    - ``word_chars``: number of characters in words.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a repeated 8-gram.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``is_content``: the label of each non-blank line. Ties resolve to content.
    - ``content_share``: fraction of ``word_chars`` in content lines.

    Null or empty texts have zero counts and fail. Long texts are not truncated, duplicate rows get
    identical results, null ids are passed through, other columns are ignored, and empty input
    returns no rows.
    """
    assessed = documents.select(
        "doc_id", _assessment_column(documents, rules).alias("assessment")
    )
    return assessed.select("doc_id", "assessment.*")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that ``assess_quality`` marks as ``kept``, unchanged."""
    return documents.filter(_assessment_column(documents, rules).kept)


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 1000,
    max_chains: int = 4000,
    initial_model: ChainModel = INITIAL_MODEL,
) -> ChainModel:
    """Fit the line classifier from document-level ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Lines of high-quality documents are labelled content, except short lines shared with other
    texts, such as headers and licences. Lines of low-quality documents are labelled boilerplate,
    except those that ``initial_model`` confidently scores as content. Training samples at most
    ``rows_per_label`` documents per label, and from them at most ``max_chains`` 16-line sequences.
    Null and other labels are ignored. Returns ``initial_model`` unless both line classes occur.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    lines = _label_lines(
        stratified_sample(documents, valid_labels, "quality", rows_per_label),
        initial_model,
    )
    sorted_lines = sort_array(collect_list(struct("number", "is_content", "features")))
    chains = (
        lines.groupBy("text_id", expr(f"number DIV {_LINES_PER_CHAIN} AS chain"))
        .agg(sorted_lines.alias("lines"))
        .orderBy(xxhash64("text_id", "chain"))
        .limit(max_chains)
        .toArrow()["lines"]
        .combine_chunks()
    )
    is_content = np.asarray(chains.flatten().field("is_content"))
    if is_content.all() or not is_content.any():
        return initial_model
    features = (
        chains.flatten()
        .field("features")
        .flatten()
        .to_numpy()
        .reshape(len(is_content), -1)
    )
    lengths = pc.list_value_length(chains).to_numpy()
    return initial_model.fitted(features, is_content, lengths, _PRIOR_PRECISION)


def _assessment_column(documents: DataFrame, rules: QualityRules) -> Column:
    return apply_text_udf(documents.sparkSession, rules.assess, _ASSESSMENT_SCHEMA)


def _feature_matrix(lines: Lines) -> np.ndarray:
    return np.column_stack([lines.features[name] for name in INITIAL_WEIGHTS])


def _extract_line_features(texts: pa.Array) -> pa.Array:
    lines = Lines.of(texts)
    matrix = _feature_matrix(lines)
    features = to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
    records = to_struct_array(
        line=lines.texts, size=lines.counts["word_chars"], features=features
    )
    return to_list_array(records, lines.per_text)


def _label_lines(sample: DataFrame, initial_model: ChainModel) -> DataFrame:
    """Return one weakly labelled row per line of each distinct text.

    Lines inherit the document label. Line-level exceptions override it only if they cover less
    than half of the text's word characters.
    """
    line_features = apply_text_udf(
        sample.sparkSession, _extract_line_features, _LINES_SCHEMA
    )
    lines = materialize(
        sample.groupBy("text")
        .agg(F.max("label").alias("label"))
        .select(xxhash64("text").alias("text_id"), "label", posexplode(line_features))
        .selectExpr("text_id", "label", "pos AS number", "col.*")
        .withColumn("line", xxhash64("line"))
    )
    is_short = F.min("size") <= _MAX_BOILERPLATE_LINE_LENGTH
    is_shared = (
        is_short & (count_distinct("text_id") >= _MIN_BOILERPLATE_TEXTS)
    ).alias("is_shared")
    products = zip_with(
        "features", lit(initial_model.weights.tolist()), lambda x, w: x * w
    )
    is_confident = (
        aggregate(products, lit(0.0), lambda acc, x: acc + x) > _CONFIDENT_LOG_ODDS
    )
    is_high_quality = col("label") == 1
    is_exception = when(col("is_shared"), is_high_quality).otherwise(
        ~is_high_quality & is_confident
    )
    margin = F.sum(expr("if(is_exception, -size, size)")).over(
        Window.partitionBy("text_id")
    )
    return (
        lines.join(lines.groupBy("line").agg(is_shared), "line")
        .withColumn("is_exception", is_exception)
        .withColumn(
            "is_content", is_high_quality != (col("is_exception") & (margin > 0))
        )
    )
