"""Encode and decode a corpus with byte-level BPE, using a compiled lexicon of its frequent words.

Spark counts the words in all texts. The most frequent are encoded once and compiled into a minimal
transducer, which each executor fetches as a single file that its workers share through a memory
map. All other words are encoded on the fly, so the lexicon affects speed but never the token ids.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc, octet_length

from twoarm.frames import sum_columns
from twoarm.llm.arrays import to_list_array, merge_by_masks, segment_sums
from twoarm.llm.byte_pairs import SHORT_WORD_BYTES, BytePairs
from twoarm.llm.texts import runs, sanitized_text
from twoarm.llm.transducer import Transducer
from twoarm.scratch import materialize_and_release, scratch_folder, distribute_package
from twoarm.sources.filesystem import FileSystem

MAX_LEXICON_WORDS = 2**17

_BYTES_PER_BATCH = 2**21
_TEXTS_PER_BATCH = 2**13


@dataclass(frozen=True)
class Codec:
    """A BPE ``vocabulary`` and a ``lexicon`` of precomputed token ids for some words."""

    vocabulary: BytePairs
    lexicon: Transducer

    @classmethod
    def map_file(cls, path: str) -> "Codec":
        """Memory-map a local file in ``to_bytes`` format, without reading or copying its arrays."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        vocabulary, lexicon = (
            part_cls(*(batch[field.name].values for field in fields(part_cls)))
            for part_cls in (BytePairs, Transducer)
        )
        return cls(vocabulary, lexicon)

    def to_bytes(self) -> bytes:
        """Serialise to a single-row Arrow IPC file with one list column per array."""
        parts = self.vocabulary, self.lexicon
        arrays = {
            field.name: getattr(part, field.name)
            for part in parts
            for field in fields(part)
        }
        batch = pa.record_batch(
            {name: to_list_array(array, [len(array)]) for name, array in arrays.items()}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word is looked up or encoded once."""
        words = self.vocabulary.split(texts)
        is_known, known_ids = self.lexicon.look_up(words.distinct)
        computed_ids = self.vocabulary.merge(words.distinct.filter(~is_known))
        ids = merge_by_masks((is_known, known_ids), (~is_known, computed_ids)).take(
            words.codes
        )
        tokens_per_word = pc.list_value_length(ids).to_numpy()
        return to_list_array(
            ids.flatten(), segment_sums(tokens_per_word, words.per_text)
        )


def compile_codec(
    documents: DataFrame, tokenizer_path: str, max_words: int = MAX_LEXICON_WORDS
) -> Codec:
    """Compile a codec from the most frequent words in ``text`` that occur at least twice.

    The lexicon holds at most ``max_words`` short words, which bounds its size; words tied across
    the cutoff are all excluded. The tokenizer file is read on the driver, not on the executors.
    """
    vocabulary = BytePairs.from_file(tokenizer_path)
    name = _distribute_codec(
        documents.sparkSession, Codec(vocabulary, Transducer.compile([]))
    )

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            words = _load_codec(name).vocabulary.split(chunk["text"])
            yield pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.codes)}
            )

    def encode_words(words: pa.Array) -> pa.Array:
        return _load_codec(name).vocabulary.merge(words)

    word_counts = materialize_and_release(
        documents.select(sanitized_text())
        .mapInArrow(count_words, "word string, uses bigint")
        .filter(octet_length("word") <= SHORT_WORD_BYTES)
        .groupBy("word")
        .agg(*sum_columns("uses"))
        .filter("uses > 1")
    )
    top_words = word_counts.filter(
        col("uses") > _find_lexicon_count_threshold(word_counts, max_words)
    )
    ids = arrow_udf(encode_words, "array<int>")("word").alias("ids")
    entries = (
        top_words.select(col("word").cast("binary"), ids).toArrow().sort_by("word")
    )
    rows = (
        row
        for batch in entries.to_batches(4096)
        for row in zip(*batch.to_pydict().values())
    )
    return Codec(vocabulary, Transducer.compile(rows))


def encode_documents(documents: DataFrame, codec: Codec) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching the ``tokenizers`` library.

    No special tokens are added, but any that appear literally in the text are encoded as their ids.
    Null or empty text yields no ids, and invalid UTF-8 is replaced first. Long texts and words are
    never truncated, duplicate rows get identical results, a null ``doc_id`` is passed through,
    other columns are ignored, and empty input yields no rows.
    """
    return _map_texts(
        documents,
        codec,
        lambda worker_codec, texts: [worker_codec.encode(texts)],
        "ids array<int>",
    )


def decode_documents(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``ids``, with special tokens.

    A null list is treated as empty, and null or unknown ids are skipped. Invalid UTF-8, such as
    from a list truncated mid-character, becomes U+FFFD. Rows are handled as in ``encode_documents``.
    """
    name = _distribute_codec(encoded.sparkSession, codec)

    def decode(ids: pa.Array) -> pa.Array:
        return _load_codec(name).vocabulary.decode(ids)

    return encoded.select("doc_id", arrow_udf(decode, "string")("ids").alias("text"))


def encode_and_decode_documents(documents: DataFrame, codec: Codec) -> DataFrame:
    """Like ``encode_documents``, but also return the ``decoded`` text, computed in the same pass."""

    def round_trip(worker_codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = worker_codec.encode(texts)
        return [ids, worker_codec.vocabulary.decode(ids)]

    return _map_texts(documents, codec, round_trip, "ids array<int>, decoded string")


def _map_texts(
    documents: DataFrame,
    codec: Codec,
    compute: Callable[[Codec, pa.Array], list[pa.Array]],
    output_schema: str,
) -> DataFrame:
    name = _distribute_codec(documents.sparkSession, codec)
    columns = ["doc_id", *(column.split()[0] for column in output_schema.split(","))]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            yield pa.record_batch(
                [chunk["doc_id"], *compute(_load_codec(name), chunk["text"])], columns
            )

    texts = documents.select(col("doc_id").cast("bigint"), sanitized_text())
    return texts.mapInArrow(process_batches, f"doc_id bigint, {output_schema}")


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in runs(batch["text"], _BYTES_PER_BATCH, _TEXTS_PER_BATCH)
        )


def _find_lexicon_count_threshold(word_counts: DataFrame, max_words: int) -> int:
    """Find the lexicon's frequency cutoff from a histogram of word counts, without sorting words."""
    histogram = (
        word_counts.groupBy("uses").count().orderBy(desc("uses")).take(max_words + 1)
    )
    for frequency, num_words in histogram:
        if (max_words := max_words - num_words) < 0:
            return frequency
    return 0


def _distribute_codec(spark: SparkSession, codec: Codec) -> str:
    """Distribute the codec to all current and future executors, and return its file name."""
    distribute_package(spark)
    name = f"codec-{uuid.uuid4().hex}.arrow"
    path = f"{scratch_folder(spark, 'codec')}/{name}"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, codec.to_bytes())
    spark.sparkContext.addFile(fs.uri(path))
    return name


@lru_cache(maxsize=1)
def _load_codec(name: str) -> Codec:
    return Codec.map_file(SparkFiles.get(name))
