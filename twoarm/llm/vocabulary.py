"""Assign ids to the words of a corpus without collecting the vocabulary on one machine.

Each block of documents hash-partitions its distinct words across shards. Each shard sums the word
counts, assigns ids to words that meet the minimum count, and returns those ids to the blocks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from twoarm.frames import named, shuffle_partitions
from twoarm.llm.arrays import to_list_array
from twoarm.llm.exchange import FAN_IN, Exchange
from twoarm.llm.varints import (
    encode_varints,
    encode_deltas,
    decode_varints,
    decode_deltas,
)
from twoarm.scratch import materialize_and_release

_BYTES_PER_SHARD = 2**23
_REQUEST_SCHEMA = "block bigint, shard bigint, places binary, words binary, uses binary"
_RESPONSE_SCHEMA = (
    "block bigint, shard bigint, places binary, numbers binary, known bigint"
)


def serialize_words(words: pa.Array, lengths: np.ndarray) -> pa.BinaryArray:
    """Join each consecutive segment of words into one byte string. Words must have no whitespace."""
    return pc.binary_join(to_list_array(words.cast(pa.binary()), lengths), b" ")


def assign_word_ids(
    blocks: DataFrame, min_count: int, fan_in: int = FAN_IN
) -> tuple[DataFrame, int]:
    """Replace each ``block``'s serialized ``words`` and varint-encoded ``uses`` with word ids.

    Also returns the vocabulary size: the number of words with a nonzero total count of at least
    ``min_count`` across all blocks. ``blocks`` is read several times, so it must be materialized.
    """
    total_bytes, num_blocks = blocks.selectExpr(
        "coalesce(sum(length(words)), 0)", "count(*)"
    ).first()
    shards = max(shuffle_partitions(blocks), math.ceil(total_bytes / _BYTES_PER_SHARD))
    word_counts = blocks.select("block", "words", "uses")
    requests = word_counts.mapInArrow(
        lambda batches: _build_shard_requests(batches, shards), _REQUEST_SCHEMA
    )
    assign_ids = partial(_assign_shard_ids, shards=shards, min_count=min_count)
    exchange = Exchange(
        _RESPONSE_SCHEMA, assign_ids, _merge_word_counts, _scatter_word_ids
    )
    responses = materialize_and_release(exchange.ask(requests, num_blocks, fan_in))
    by_shard = responses.groupBy("shard").agg(*named(known="max(known)"))
    vocab_size = by_shard.selectExpr("sum(known)").first()[0] or 0
    by_block = responses.groupBy("block").agg(
        *named(parts="collect_list(struct(places, numbers))")
    )
    word_ids = by_block.select("block", "parts.places", "parts.numbers")
    return (
        blocks.drop("words", "uses").join(word_ids.hint("merge"), "block", "left"),
        vocab_size,
    )


def decode_word_ids(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the word ids of a block from ``assign_word_ids``. Out-of-vocabulary words get 0."""
    positions = decode_deltas(pc.list_flatten(block["places"]))[0]
    word_ids = np.empty(len(positions), np.int64)
    word_ids[positions] = decode_varints(pc.list_flatten(block["numbers"]))[0]
    return word_ids


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and shard with the words, their block positions and their counts."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        if words := block["words"][0].as_py().split():
            word_shards = (
                np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64) % shards
            )
            order = np.argsort(word_shards, kind="stable")
            shard_ids, lengths = np.unique(word_shards, return_counts=True)
            yield pa.record_batch(
                {
                    "block": np.full(len(shard_ids), block["block"][0].as_py()),
                    "shard": shard_ids,
                    "places": encode_deltas(order, lengths),
                    "words": serialize_words(
                        pa.array(words, pa.binary()).take(order), lengths
                    ),
                    "uses": encode_varints(
                        decode_varints(block["uses"])[0][order], lengths
                    ),
                }
            )


def _assign_shard_ids(questions: pa.Table, shards: int, min_count: int) -> pa.Table:
    """Assign globally unique ids to a shard's words in descending order of frequency."""
    counts, lengths = decode_varints(questions["uses"])
    words = _words(questions).dictionary_encode()
    codes = words.indices.to_numpy()
    totals = np.bincount(codes, counts)
    vocab_codes = np.flatnonzero(totals >= max(min_count, 1))
    vocabulary = pa.table(
        {"uses": totals[vocab_codes], "word": words.dictionary.take(vocab_codes)}
    )
    order = pc.sort_indices(
        vocabulary, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    word_ids = np.zeros(len(totals), np.int64)
    word_ids[vocab_codes[order]] = (
        1 + questions["shard"][0].as_py() + shards * np.arange(len(vocab_codes))
    )
    return (
        questions.select(["block", "shard", "places"])
        .append_column("numbers", encode_varints(word_ids[codes], lengths))
        .append_column("known", pa.array(np.full(len(questions), len(vocab_codes))))
    )


def _merge_word_counts(questions: pa.Table) -> dict[str, pa.Array]:
    """Merge requests from several blocks into sorted distinct words with summed counts."""
    distinct_words, codes = _ranked(_words(questions))
    totals = np.bincount(codes, decode_varints(questions["uses"])[0])
    lengths = [len(distinct_words)]
    return {
        "places": encode_deltas(np.arange(len(distinct_words)), lengths),
        "words": serialize_words(distinct_words, lengths),
        "uses": encode_varints(totals.astype(np.int64), lengths),
    }


def _scatter_word_ids(questions: pa.Table, answer: pa.Table) -> pa.Table:
    word_ids = decode_varints(answer["numbers"])[0][_ranked(_words(questions))[1]]
    return (
        questions.select(["block", "shard", "places"])
        .append_column(
            "numbers", encode_varints(word_ids, decode_varints(questions["uses"])[1])
        )
        .append_column("known", pa.repeat(answer["known"][0], len(questions)))
    )


def _words(questions: pa.Table) -> pa.BinaryArray:
    return pc.split_pattern(questions["words"].combine_chunks(), " ").flatten()


def _ranked(words: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the sorted distinct words and each input word's index into them."""
    distinct_words = words.unique().sort()
    return distinct_words, pc.index_in(words, distinct_words).to_numpy()
