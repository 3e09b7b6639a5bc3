"""Order MinHash: sketches that collide for texts with the same word shingles in the same order.

Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from twoarm.llm.alignment import banded_edit_distance
from twoarm.llm.arrays import (
    ItemSets,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    merge_by_masks,
    splitmix64,
    to_struct_array,
    segment_sums,
)
from twoarm.llm.texts import Words, code_points

_HASHES_PER_CHUNK = 2**17
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Scripts written without spaces, and the length at which any token is treated as unspaced text.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)
_MIN_UNSPACED_CHARS = 100


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Lowercase each text, split it on ASCII whitespace, and return the 32-bit word hashes.

    In text written without spaces, each character counts as a word.
    """
    words = Words.of(pc.utf8_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), "<u4")
    is_unspaced = pc.utf8_length(words.distinct).to_numpy() >= _MIN_UNSPACED_CHARS
    is_unspaced |= np.asarray(
        pc.match_substring_regex(words.distinct, _UNSPACED_SCRIPTS)
    )
    if is_unspaced.any():
        by_word = to_list_array(
            hashes[~is_unspaced], np.ones((~is_unspaced).sum(), int)
        )
        by_char = to_list_array(*code_points(words.distinct.filter(is_unspaced)))
        tokens = merge_by_masks((~is_unspaced, by_word), (is_unspaced, by_char)).take(
            words.codes
        )
        lengths = segment_sums(pc.list_value_length(tokens).to_numpy(), words.per_text)
        flat_hashes = tokens.flatten().to_numpy()
    else:
        flat_hashes, lengths = hashes[words.codes], words.per_text
    return [
        flat_hashes[start:end] for start, end in pairwise(lengths_to_offsets(lengths))
    ]


@dataclass(frozen=True)
class OrderMinHash:
    """LSH scheme for finding texts whose word-level edit similarity is at least ``threshold``.

    Edit similarity is one minus the edit distance divided by the length of the longer sequence. A
    shingle is ``shingle_words`` consecutive words, or all words of a shorter text.

    Each of the ``tables`` hash tables selects the ``samples`` shingles with the smallest hashes,
    distinguishing repeats by occurrence number, and keeps them in text order. With the defaults and
    randomly placed edits, texts collide in about 11 tables if 10% of their words differ. Even at
    the threshold, 90% of pairs collide in at least one. A pair with ``sure_agreements`` or more
    collisions is a candidate regardless of bucket size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 2
    tables: int = 64
    sure_agreements: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.sure_agreements <= self.tables):
            raise ValueError(
                "threshold must be in (0, 1] and sure_agreements from 1 to tables"
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and its bucket in every hash table."""
        words = hash_words(texts)
        multipliers = splitmix64(np.arange(1, self.tables + 1, dtype=np.uint64)) | 1
        sampled = np.stack(
            [self._sample(self.shingles(text), multipliers) for text in words]
        )
        buckets = multipliers
        for i in range(self.samples):
            buckets = splitmix64(buckets + sampled[:, :, i])
        bucket_lists = to_list_array(
            buckets.view(np.int64).ravel(), np.full(len(texts), self.tables)
        )
        return to_struct_array(
            length=np.array(list(map(len, words))), buckets=bucket_lists
        )

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle hashes in text order. A text without words has one empty shingle."""
        width = min(self.shingle_words, len(words))
        hashes = np.ones(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (hashes + words[offset : offset + len(hashes)]) * _GOLDEN_RATIO
        return hashes

    def prefix(self, words: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Return the leading ``shared`` shingles of a text, for prefix filtering.

        The prefix ends once the remaining shingles cover less than ``threshold`` of the words. If
        the common shingles of two texts cover that fraction of both, the first of them is in both
        prefixes, provided that all texts use the same global ordering.
        """
        shingles = self.shingles(words).view(np.int64)
        hash_order = np.argsort(shared)
        candidates = hash_order[shared[hash_order][:-1].searchsorted(shingles)]
        ranks = np.where(shared[candidates] == shingles, candidates, -1)
        max_rank_per_word = np.full(max(len(words), 1), -1)
        for offset in range(len(max_rank_per_word) - len(ranks) + 1):
            window = max_rank_per_word[offset : offset + len(ranks)]
            np.maximum(window, ranks, out=window)
        return shared[: np.sort(max_rank_per_word)[self._most_edits(len(words))] + 1]

    def links(
        self,
        texts: Sequence[np.ndarray],
        query_indices: np.ndarray,
        components: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Compare the texts at ``query_indices`` with all texts; yield pairs that merge components.

        Each word missing from the other text costs at least one edit. One matrix product gives this
        lower bound for all pairs, so only plausible pairs that are not yet connected are aligned.
        """
        word_sets = [
            _hash_with_occurrence(words.astype(np.uint64) << 32) for words in texts
        ]
        lengths = np.array(list(map(len, texts)))
        overlap_matrix = _to_item_sets([word_sets[i] for i in query_indices]).overlaps(
            _to_item_sets(word_sets)
        )
        components = components.copy()
        for i, overlaps in zip(query_indices, overlap_matrix, strict=True):
            max_lengths = np.maximum(lengths, lengths[i])
            max_edits = self._most_edits(max_lengths)
            for j in np.flatnonzero(
                (max_lengths - overlaps <= max_edits) & (components != components[i])
            ):
                if components[j] == components[i]:
                    continue
                if banded_edit_distance(texts[i], texts[j], max_edits[j]) is not None:
                    components[components == components[j]] = components[i]
                    yield i, j

    def _most_edits(self, num_words: np.ndarray | int) -> np.ndarray:
        return np.floor(np.round((1 - self.threshold) * num_words, 6)).astype(int)

    def _sample(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return one row per table with its minimum-hash shingles in text order."""
        occurrence_hashes = _hash_with_occurrence(shingles)
        positions = np.empty((self.tables, self.samples), np.int64)
        step = math.ceil(_HASHES_PER_CHUNK / len(occurrence_hashes))
        for start in range(0, self.tables, step):
            hashes = np.multiply.outer(
                multipliers[start : start + step], occurrence_hashes
            )
            for sample in range(self.samples):
                min_indices = positions[start : start + step, sample] = hashes.argmin(
                    axis=1
                )
                hashes[np.arange(len(hashes)), min_indices] = 2**64 - 1
        return occurrence_hashes[np.sort(positions, axis=1)]


def _hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrences = np.empty(len(shingles), np.uint64)
    occurrences[order] = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return splitmix64(shingles + occurrences)


def _to_item_sets(sets: Sequence[np.ndarray]) -> ItemSets:
    items = np.concatenate(sets)
    order = np.argsort(items)
    return ItemSets(
        items[order], segment_ids(np.array(list(map(len, sets))))[order], len(sets)
    )
