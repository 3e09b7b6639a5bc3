"""Branch-and-bound top-k retrieval in a segment, using range maximum queries on posting lists.

A sparse table (Bender and Farach-Colton, 2000) returns the maximum impact in any range of a posting
list with two lookups. Summed over the query terms, these maxima give an upper bound on the score of
every document in an interval. The intervals with the highest bounds are split at their
maximum-impact document, which is scored, until no remaining interval can improve the top k.
"""

from typing import NamedTuple

import numpy as np

from twoarm.llm.arrays import lengths_to_offsets, segment_ids
from twoarm.llm.postings import DOCUMENTS_PER_SEGMENT, DOC_INDEX_BITS

# Each entry packs an impact (high bits) and a document tag (low bits). Tags randomly permute the
# document indices, so a run of equal impacts is split at a random pivot instead of at one end.
_DOC_INDEX_TO_TAG = np.random.default_rng(0).permutation(DOCUMENTS_PER_SEGMENT)
_TAG_TO_DOC_INDEX = np.argsort(_DOC_INDEX_TO_TAG)
_SPLITS_PER_CHUNK = 256
_CELLS_PER_CHUNK = 2**16


class Ranking(NamedTuple):
    """The current top-k documents, sorted by descending score with ties broken by id."""

    scores: np.ndarray = np.zeros(0, np.int64)
    doc_ids: np.ndarray = np.zeros(0, np.int64)

    def admits(self, scores: np.ndarray, doc_ids: np.ndarray, k: int) -> np.ndarray:
        """Return a mask of the candidates that qualify for the top ``k``."""
        if len(self.scores) < k:
            return scores > 0
        return scores + (doc_ids < self.doc_ids[-1]) > self.scores[-1]

    def with_more(self, scores: np.ndarray, doc_ids: np.ndarray, k: int) -> "Ranking":
        scores = np.append(self.scores, scores)
        doc_ids = np.append(self.doc_ids, doc_ids)
        top_indices = np.lexsort((doc_ids, -scores))[:k]
        return Ranking(scores[top_indices], doc_ids[top_indices])


class SparseTables:
    """Range maximum queries over lists concatenated in descending order of length.

    Level k stores the maximum of the 2**k values starting at each position, and covers only the
    lists with at least that many values.
    """

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        levels = [values]
        max_size = int(sizes.max(initial=1))
        for half in (2**level for level in range(max_size.bit_length() - 1)):
            previous_level = levels[-1][: sizes[sizes >= 2 * half].sum()]
            levels.append(np.maximum(previous_level[:-half], previous_level[half:]))
        self._entries = np.concatenate([*levels, np.zeros(1, values.dtype)])
        # Offsets from a range's start and stop to its two table entries, indexed by range length.
        # For an empty range they are out of bounds and get clipped to the trailing zero sentinel.
        level = np.log2(np.arange(1, max_size + 1)).astype(int)
        level_offsets = lengths_to_offsets(list(map(len, levels)))[level]
        self._from_start = np.append(len(self._entries), level_offsets)
        self._from_stop = np.append(len(self._entries), level_offsets - 2**level)

    def maxima(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the maximum of each range ``[start, stop)``, or 0 for an empty range."""
        lengths = stops - starts
        return np.maximum(
            self._entries.take(self._from_start.take(lengths) + starts, mode="clip"),
            self._entries.take(self._from_stop.take(lengths) + stops, mode="clip"),
        )


class ImpactLists:
    """Posting lists of one segment, longest first, with an impact below 2**20 per posting.

    ``scored`` counts the documents that were fully scored during searches.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        places: np.ndarray,
        impacts: np.ndarray,
    ):
        self.scored = 0
        self._doc_ids = doc_ids
        entries = impacts << DOC_INDEX_BITS | _DOC_INDEX_TO_TAG[places]
        self._tables = SparseTables(entries.astype(np.uint32), sizes)
        # A bitmap per list, with cumulative popcounts, maps a document to its position in the list.
        self._bits = np.zeros((len(sizes), len(doc_ids) // 64 + 1), np.uint64)
        word_indices = segment_ids(sizes) * self._bits.shape[1] + (places >> 6)
        np.add.at(self._bits.reshape(-1), word_indices, _bit_mask(places))
        self._before = lengths_to_offsets(np.bitwise_count(self._bits))[:-1].reshape(
            self._bits.shape
        )

    def improve(
        self, top_k: Ranking, list_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> Ranking:
        """Merge this segment's top ``k`` documents for the weighted lists into ``top_k``."""
        bits = self._bits[list_ids].T.copy()
        base_ranks = self._before[list_ids].T.copy()
        chunk_size = min(_SPLITS_PER_CHUNK, -(-_CELLS_PER_CHUNK // len(list_ids)))
        # Each column of ``edges`` holds the boundaries of adjacent intervals. Each column of
        # ``pending`` is an interval: (start, maximum-impact document, stop, score upper bound).
        edges = np.array([[0], [len(self._doc_ids)]])
        pending = np.zeros((4, 0), np.int64)
        while edges.size:
            low_bits = (
                bits.take(edges >> 6, axis=0)
                & (_bit_mask(edges) - np.uint64(1))[..., None]
            )
            positions = base_ranks.take(edges >> 6, axis=0) + np.bitwise_count(low_bits)
            entries = self._tables.maxima(positions[:-1], positions[1:]).reshape(
                -1, len(list_ids)
            )
            term_bounds = (entries >> DOC_INDEX_BITS) * weights
            tags = (
                entries[np.arange(len(entries)), term_bounds.argmax(axis=1)]
                % DOCUMENTS_PER_SEGMENT
            )
            starts = edges[:-1].ravel()
            stops = edges[1:].ravel()
            bounds = term_bounds.sum(axis=1)

            singletons = np.flatnonzero(stops - starts == 1)
            scores = bounds[singletons]
            doc_ids = self._doc_ids[starts[singletons]]
            self.scored += len(singletons)
            if (qualifies := top_k.admits(scores, doc_ids, k)).any():
                top_k = top_k.with_more(scores[qualifies], doc_ids[qualifies], k)

            splittable = np.array([starts, _TAG_TO_DOC_INDEX[tags], stops, bounds])[
                :, stops - starts > 1
            ]
            pending = np.concatenate([pending, splittable], axis=1)
            pending = pending[:, top_k.admits(pending[3], self._doc_ids[pending[0]], k)]
            if pending.shape[1] > chunk_size:
                pending = pending[:, np.argpartition(-pending[3], chunk_size)]
            (starts, pivots, stops, _), pending = (
                pending[:, :chunk_size],
                pending[:, chunk_size:],
            )
            edges = np.array([starts, pivots, pivots + 1, stops])
        return top_k


def _bit_mask(places: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (places & 63).astype(np.uint64)
