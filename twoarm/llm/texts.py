"""Apply vectorised Python functions to whole texts in size-bounded chunks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from twoarm.llm.arrays import lengths_to_offsets, segment_sums
from twoarm.scratch import distribute_package

BYTES_PER_CHUNK = 2**20
TEXTS_PER_CHUNK = 1024


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced and nulls as empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def runs(
    texts: pa.Array, max_bytes: int = BYTES_PER_CHUNK, max_texts: int = TEXTS_PER_CHUNK
) -> Iterator[slice]:
    """Yield slices that split a batch into chunks. A text over ``max_bytes`` gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_texts)
        yield slice(start, stop)
        # Python workers are reused across tasks, and Arrow's pool would retain its peak allocation.
        pa.default_memory_pool().release_unused()
        start = stop


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to each chunk of the ``text`` column as an Arrow UDF of ``return_type``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in runs(texts)])

    distribute_package(spark)
    return arrow_udf(apply_in_chunks, return_type)(sanitized_text())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the ``len(texts) + 1`` text offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the character count of each text."""
    joined = "".join(texts.to_pylist()).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), pc.utf8_length(texts).to_numpy()


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        return cls.from_parts(parts.flatten(), pc.list_value_length(parts).to_numpy())

    @classmethod
    def from_parts(cls, parts: pa.Array, parts_per_text: np.ndarray) -> "Words":
        """Build from already split texts, dropping empty parts."""
        is_word = pc.binary_length(parts).to_numpy() > 0
        encoded = parts.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            segment_sums(is_word, parts_per_text),
        )
