"""Encode texts with a Hugging Face ``tokenizers`` file, optionally caching token ids per word."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from twoarm.llm.arrays import lengths_to_offsets, segment_sums
from twoarm.llm.texts import Words

_WORD_CACHE_SIZE = 1_000_000
_TEXTS_PER_CALL = 4096
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text token counts. Adds no special tokens."""
        ids = self._tokenize(texts)
        return ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy()

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)


class WordEncoder(TextEncoder):
    """Caching encoder that returns the same ids as ``TextEncoder`` several times faster.

    The tokenizer must encode each word independently, ignore case, discard whitespace, and split
    between a letter and a following full stop or comma. Caches the ids of up to ``max_words`` words.
    """

    def __init__(self, path: str, max_words: int = _WORD_CACHE_SIZE):
        super().__init__(path)
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _pre_tokenize(texts)
        raw_words = words.distinct
        normalized = pc.if_else(
            pc.utf8_is_alpha(raw_words), pc.ascii_lower(raw_words), raw_words
        )
        encoded = normalized.dictionary_encode()
        ids = self._recall(encoded.dictionary).take(
            encoded.indices.to_numpy()[words.codes]
        )
        tokens_per_word = pc.list_value_length(ids).to_numpy()
        return ids.flatten().to_numpy(), segment_sums(tokens_per_word, words.per_text)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, tokenizing and caching any misses."""
        if len(self._words) > self._max_words:
            # Frequent words tend to be cached first, so evict the newer half.
            num_retained = self._max_words // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def encoder_for(path: str, by_words: bool) -> TextEncoder:
    """Return a cached encoder, shared by all tasks in a Python worker."""
    return WordEncoder(path) if by_words else TextEncoder(path)


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split after ASCII whitespace, and between an ASCII letter and a full stop or comma."""
    raw_bytes = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(raw_bytes, np.uint8)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[text_offsets] = True
    part_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(raw_bytes)
    )
    parts_per_text = np.diff(np.searchsorted(part_offsets, text_offsets))
    return Words.from_parts(pc.ascii_rtrim_whitespace(parts), parts_per_text)
