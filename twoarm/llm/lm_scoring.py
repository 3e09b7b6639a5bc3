"""Score documents by the cross-entropy difference between a target and a background language model.

Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010).

The models are never collected on one machine. Documents are packed into blocks of a few megabytes.
Each block sends its n-gram counts to the shards that own those n-grams, and each shard returns the
totals over all blocks. Even the most frequent n-gram therefore costs one entry per block, not one
per occurrence. With many blocks, intermediate tasks pre-aggregate those entries. The vocabulary is
sharded in the same way.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from twoarm.frames import shuffle_partitions
from twoarm.llm.arrays import (
    differs_from_previous,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    splitmix64,
)
from twoarm.llm.exchange import FAN_IN, Exchange
from twoarm.llm.texts import Words, runs, sanitized_text
from twoarm.llm.varints import (
    encode_varints,
    encode_deltas,
    decode_varints,
    decode_deltas,
)
from twoarm.llm.vocabulary import assign_word_ids, serialize_words, decode_word_ids
from twoarm.scratch import materialize_and_release, distribute_package

_START, _END, _UNKNOWN = 1, 2, 3
_BYTES_PER_BLOCK = 3 * 2**20
_TEXTS_PER_BLOCK = 10_000
_NGRAMS_PER_SHARD = 3_000_000
_MODELS = ("target", "background")
_BLOCK_SCHEMA = """doc_ids array<bigint>, in_target array<boolean>, lengths array<bigint>, tokens binary,
    words binary, uses binary"""
_COUNT_SCHEMA = """block bigint, shard bigint, lasts binary, contexts binary, target binary,
    background binary"""
_TOTALS = "block bigint, shard bigint, target binary, background binary"
_LOSS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    order: int = 2,
    prior_weight: float = 1000.0,
    min_count: int = 2,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each document's ``n_tokens``, its loss under each model and the difference, ``score``.

    The target model is trained on the rows where ``in_target`` is true, and the background model on
    all rows. Losses are in bits per token, and a lower ``score`` means more similar to the target.
    Tokens are the lowercased words of ``text`` followed by an end token.

    Both models use the same ``order``, vocabulary and Dirichlet smoothing, in which the next lower
    order counts as ``prior_weight`` observations. The vocabulary is every word that occurs at least
    ``min_count`` times in the target, with no size limit, plus one unknown-word token. Scoring is
    leave-one-out: a row's own n-grams are subtracted from the counts, so it gains nothing from
    being in the target.

    A null or empty text consists of the end token only, a null ``in_target`` is treated as false,
    and a null ``doc_id`` is passed through. Duplicate rows are each counted and get equal scores.
    With no target rows, the target model is uniform. Long texts are not truncated, other columns
    are ignored, and empty input returns no rows.

    Each task aggregates the counts of at most about ``fan_in`` blocks; this does not affect results.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    distribute_package(documents.sparkSession)
    rows = documents.select(
        col("doc_id").cast("bigint"),
        sanitized_text(),
        coalesce(in_target, lit(False)).alias("in_target"),
    )
    encoded = materialize_and_release(_encode_blocks(rows))
    token_count_sql = "coalesce(sum(aggregate(lengths, 0L, (a, b) -> a + b)), 0)"
    token_count, block_count = encoded.selectExpr(token_count_sql, "count(*)").first()
    blocks, vocab_size = assign_word_ids(encoded, min_count, fan_in)
    num_shards = max(
        shuffle_partitions(rows), math.ceil(token_count * order / _NGRAMS_PER_SHARD)
    )
    params = _ModelParams(order, vocab_size, num_shards, prior_weight)
    counts = blocks.mapInArrow(params.count, _COUNT_SCHEMA)
    totals = Exchange(
        _TOTALS, _aggregate_shard_counts, _merge_counts, _scatter_totals
    ).ask(counts, block_count, fan_in)
    cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    losses = cogrouped.applyInArrow(
        lambda block, shard_totals: params.losses(block, shard_totals), _LOSS_SCHEMA
    )
    return losses.withColumn("score", expr("target_loss - background_loss"))


def _encode_blocks(rows: DataFrame) -> DataFrame:
    """Pack documents into blocks, one row each, with a dictionary of their distinct ``words``.

    ``uses`` holds each word's count in the target rows, and ``tokens`` the documents' words as
    compressed dictionary indices.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in runs(batch["text"], _BYTES_PER_BLOCK, _TEXTS_PER_BLOCK):
                words = Words.of(pc.utf8_lower(batch["text"][chunk]))
                in_target = np.repeat(
                    np.asarray(batch["in_target"][chunk]), words.per_text
                )
                target_counts = np.bincount(
                    words.codes[in_target], minlength=len(words.distinct)
                )
                list_sizes = [len(words.per_text)]
                yield pa.record_batch(
                    {
                        "doc_ids": to_list_array(batch["doc_id"][chunk], list_sizes),
                        "in_target": to_list_array(
                            batch["in_target"][chunk], list_sizes
                        ),
                        "lengths": to_list_array(words.per_text + 1, list_sizes),
                        "tokens": [
                            zstandard.compress(words.codes.astype("<u4").tobytes())
                        ],
                        "words": serialize_words(words.distinct, [len(target_counts)]),
                        "uses": encode_varints(target_counts, [len(target_counts)]),
                    }
                )

    return rows.mapInArrow(encode, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def _decode_tokens(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct symbols, ``_START`` and ``_END`` first, and each token's index."""
    symbols = np.concatenate(([_START, _END], _UNKNOWN + decode_word_ids(block)))
    distinct, inverse = _unique_with_inverse(symbols)
    word_codes = np.frombuffer(zstandard.decompress(block["tokens"][0].as_py()), "<u4")
    doc_ends = np.cumsum(_flatten_to_numpy(block["lengths"]) - 1)
    return distinct, np.insert(inverse[2:][word_codes], doc_ends, inverse[1])


def _decode_ngram_counts(
    counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-grams' last symbols, contexts and dense ranks, and the number of n-grams per row.

    Ranks are ordered by last symbol first.
    """
    last_symbols, lengths = decode_deltas(counts["lasts"])
    contexts = decode_varints(counts["contexts"])[0].reshape(len(last_symbols), -1)
    distinct, codes = [0], 0
    for symbols in (*contexts.T, last_symbols):
        distinct, codes = _unique_with_inverse(symbols * len(distinct) + codes)
    return last_symbols, contexts, codes, lengths


def _sum_counts(counts: pa.Table, model: str, codes: np.ndarray) -> np.ndarray:
    return np.bincount(codes, decode_varints(counts[model])[0]).astype(np.int64)


def _aggregate_shard_counts(counts: pa.Table) -> pa.Table:
    """Return, for each block, the totals of the n-grams it sent to this shard, in the order sent."""
    codes, lengths = _decode_ngram_counts(counts)[2:]
    totals = {
        model: encode_varints(_sum_counts(counts, model, codes)[codes], lengths)
        for model in _MODELS
    }
    return pa.table({"block": counts["block"], "shard": counts["shard"], **totals})


def _merge_counts(counts: pa.Table) -> dict[str, pa.Array]:
    """Deduplicate the n-grams of several blocks and sum their counts, in rank order."""
    last_symbols, contexts, codes, _ = _decode_ngram_counts(counts)
    unique_indices = np.empty(codes.max() + 1, np.int64)
    unique_indices[codes] = np.arange(len(codes))
    list_sizes = np.array([len(unique_indices)])
    return {
        "lasts": encode_deltas(last_symbols[unique_indices], list_sizes),
        "contexts": encode_varints(
            contexts[unique_indices].ravel(), list_sizes * contexts.shape[1]
        ),
        **{
            model: encode_varints(_sum_counts(counts, model, codes), list_sizes)
            for model in _MODELS
        },
    }


def _scatter_totals(counts: pa.Table, answer: pa.Table) -> pa.Table:
    codes, lengths = _decode_ngram_counts(counts)[2:]
    totals = {
        model: encode_varints(decode_varints(answer[model])[0][codes], lengths)
        for model in _MODELS
    }
    return pa.table({"block": counts["block"], "shard": counts["shard"], **totals})


@dataclass(frozen=True)
class _ModelParams:
    """Parameters shared by both models, used to count and score the n-grams of a block."""

    order: int
    known_words: int
    shards: int
    prior_weight: float

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per block and shard, with the block's n-grams and their counts per model."""
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ngrams, codes = self._ngrams(block)
            in_target = np.repeat(
                _flatten_to_numpy(block["in_target"]),
                _flatten_to_numpy(block["lengths"]),
            )
            shard_ids = self._shard(ngrams)
            sort_order = np.lexsort((ngrams[:, 0], shard_ids))
            shards, sizes = np.unique(shard_ids, return_counts=True)
            counts = (
                np.bincount(model_codes.ravel(), minlength=len(ngrams))[sort_order]
                for model_codes in (codes.compress(in_target, axis=1), codes)
            )
            last_symbols = encode_deltas(ngrams[sort_order, 0], sizes)
            contexts = encode_varints(
                ngrams[sort_order, 1:].ravel(), sizes * (self.order - 1)
            )
            value_columns = [
                last_symbols,
                contexts,
                *(encode_varints(model_counts, sizes) for model_counts in counts),
            ]
            key_columns = [
                np.full(len(shards), block["block"][0].as_py()),
                shards.astype(np.int64),
            ]
            names = ["block", "shard", "lasts", "contexts", *_MODELS]
            yield pa.record_batch([*key_columns, *value_columns], names)

    def losses(self, block: pa.Table, shard_totals: pa.Table) -> pa.Table:
        """Compute the mean per-token loss of each document in a block from the shards' totals."""
        ngrams, codes = self._ngrams(block)
        sort_order = np.lexsort((ngrams[:, 0], self._shard(ngrams)))
        shard_totals = shard_totals.sort_by("shard")
        lengths = _flatten_to_numpy(block["lengths"])
        doc_indices = segment_ids(lengths)
        doc_counts = np.stack(
            [_occurrence_counts(doc_indices * len(ngrams) + level) for level in codes]
        )
        in_training_set = {
            "target": _flatten_to_numpy(block["in_target"])[doc_indices],
            "background": True,
        }
        result = {"doc_id": pc.list_flatten(block["doc_ids"]), "n_tokens": lengths}
        for model in _MODELS:
            totals = np.empty(len(ngrams), np.int64)
            totals[sort_order] = decode_varints(shard_totals[model])[0]
            probs = self._chances(
                totals[codes] - doc_counts * in_training_set[model], lengths
            )
            result[f"{model}_loss"] = (
                np.bincount(doc_indices, -np.log2(probs)) / lengths
            )
        return pa.table(result)

    def _chances(self, ngram_counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each token's smoothed probability from the counts of the n-grams ending in it."""
        offsets = lengths_to_offsets(lengths)
        # Add 2 to the vocabulary size for the unknown-word token and the end token.
        probs = 1 / (self.known_words + 2)
        context_counts = ngram_counts[0]
        for level_counts in ngram_counts[1:]:
            probs = (level_counts + self.prior_weight * probs) / (
                context_counts + self.prior_weight
            )
            context_counts = np.roll(level_counts, 1)
            # The number of document starts equals the number of end tokens.
            context_counts[offsets[:-1]] = ngram_counts[1, offsets[1:] - 1]
        return probs

    def _ngrams(
        self, block: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams and, per length from 0, the index of the one ending at each token.

        Each n-gram is a row of ``order`` symbols, in reverse order and padded with zeros.
        """
        symbols, token_codes = _decode_tokens(block)
        doc_starts = lengths_to_offsets(_flatten_to_numpy(block["lengths"]))[:-1]
        ngrams = [np.zeros((1, self.order), np.int64)]
        inverse = 0
        codes = np.zeros((self.order + 1, len(token_codes)), np.int32)
        for length in range(1, self.order + 1):
            distinct, inverse = _unique_with_inverse(
                inverse * len(symbols) + token_codes
            )
            suffix_indices, symbol_indices = np.divmod(distinct, len(symbols))
            extended = ngrams[-1][suffix_indices]
            extended[:, length - 1] = symbols[symbol_indices]
            codes[length] = inverse + sum(map(len, ngrams))
            ngrams.append(extended)
            token_codes = np.roll(token_codes, 1)
            token_codes[doc_starts] = np.searchsorted(symbols, _START)
        return np.concatenate(ngrams), codes

    def _shard(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ngrams), np.uint64)
        for symbols in ngrams.view(np.uint64).T:
            hashes = splitmix64(hashes + symbols)
        shard_ids = hashes % self.shards
        return shard_ids.astype(np.min_scalar_type(self.shards))


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    inverse = _unique_with_inverse(values)[1]
    return np.bincount(inverse).astype(np.int32)[inverse]


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of non-negative 64-bit integers."""
    index_bits = len(values).bit_length()
    if values.max(initial=0) >> (63 - index_bits):
        return np.unique(values, return_inverse=True)
    # Packing each index into the low bits and sorting is much faster than an argsort.
    sort_keys = values << index_bits
    sort_keys |= np.arange(len(values))
    sort_keys.sort()
    positions = sort_keys & (2**index_bits - 1)
    sort_keys >>= index_bits
    is_first = differs_from_previous(sort_keys)
    inverse = np.empty_like(values)
    inverse[positions] = np.cumsum(is_first, dtype=np.int32) - 1
    return sort_keys[is_first], inverse
