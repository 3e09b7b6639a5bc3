"""Inverted index segments, each storing the posting lists of a bounded document set in one row."""

from collections.abc import Iterable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from twoarm.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from twoarm.llm.texts import Words, runs, utf8_bytes

SEGMENT_SCHEMA = """first_id bigint, documents bigint, length bigint, doc_ids binary,
    lengths binary, terms binary, sizes binary, places binary, counts binary"""
DOC_INDEX_BITS = 12
DOCUMENTS_PER_SEGMENT = 2**DOC_INDEX_BITS

_POSTINGS_PER_SEGMENT = 2**21
# Lowercase ASCII letters and map non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_letters + digits else ord(" ")
    for byte in range(256)
).lower()


class PostingLists(NamedTuple):
    """Concatenated posting lists.

    ``terms`` and ``sizes`` have one entry per list. ``places`` (document indices) and ``counts``
    (term frequencies) have one entry per posting.
    """

    terms: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    counts: np.ndarray


class _PartialIndex(NamedTuple):
    """Postings for a chunk of documents; ``codes`` index into the chunk's distinct ``terms``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


class Segment:
    """Reader for one ``SEGMENT_SCHEMA`` row. A document's index is its rank by id in the row."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self._batch, self._row = batch, row

    def doc_ids(self) -> np.ndarray:
        return self._unpacked("doc_ids", "<i8")

    def lengths(self) -> np.ndarray:
        return self._unpacked("lengths", "<i8")

    def document_frequencies(self, query_terms: pa.Array) -> np.ndarray:
        """Return the document frequency of each of ``query_terms``, which must be distinct."""
        term_ids, query_indices = self._find(query_terms)
        frequencies = np.zeros(len(query_terms), np.int64)
        frequencies[query_indices] = self._unpacked("sizes", "<u2")[term_ids]
        return frequencies

    def lists(self, query_terms: pa.Array) -> PostingLists:
        """Return the posting lists of the ``query_terms`` found in this segment, longest first."""
        term_ids, query_indices = self._find(query_terms)
        sizes = self._unpacked("sizes", "<u2").astype(np.int64)
        order = np.argsort(-sizes[term_ids], kind="stable")
        term_ids = term_ids[order]
        postings = concat_ranges(lengths_to_offsets(sizes)[term_ids], sizes[term_ids])
        doc_indices = self._unpacked("places", "<u2")
        counts = self._unpacked("counts", "<u4")
        selected = (
            values[postings].astype(np.int64) for values in (doc_indices, counts)
        )
        return PostingLists(query_indices[order], sizes[term_ids], *selected)

    def _find(self, query_terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching terms in the segment vocabulary and in ``query_terms``."""
        joined_terms = pa.array([self._unpacked("terms", np.uint8).tobytes()]).cast(
            pa.string()
        )
        matches = pc.index_in(
            pc.ascii_split_whitespace(joined_terms).flatten(), query_terms
        )
        return np.flatnonzero(matches.is_valid()), matches.drop_null().to_numpy()

    def _unpacked(self, column: str, dtype: np.dtype | str) -> np.ndarray:
        compressed = self._batch[column][self._row].as_buffer()
        return np.frombuffer(zstandard.decompress(compressed), dtype)


def extract_terms(texts: pa.Array) -> Words:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    content, offsets = utf8_bytes(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(
        content.tobytes().translate(_NORMALIZATION_TABLE)
    )
    return Words.of(pa.StringArray.from_buffers(len(texts), *buffers))


def segments_of(
    batches: Iterable[pa.RecordBatch], max_documents: int
) -> Iterator[pa.RecordBatch]:
    """Build inverted index segments (``SEGMENT_SCHEMA``) from rows of ``doc_id`` and ``text``."""
    pending, num_docs, num_postings = [], 0, 0
    for batch in batches:
        for chunk in runs(batch["text"], max_texts=-(-max_documents // 4)):
            index = _build_partial_index(batch[chunk])
            if (
                num_docs + len(index.doc_ids) > max_documents
                or num_postings > _POSTINGS_PER_SEGMENT
            ):
                yield _build_segment(pending)
                pending, num_docs, num_postings = [], 0, 0
            pending.append(index)
            num_docs = num_docs + len(index.doc_ids)
            num_postings = num_postings + len(index.codes)
    if pending:
        yield _build_segment(pending)


def _build_partial_index(documents: pa.RecordBatch) -> _PartialIndex:
    words = extract_terms(documents["text"])
    term_doc_keys = words.codes.astype(np.int64) << DOC_INDEX_BITS | segment_ids(
        words.per_text
    )
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    codes, doc_indices = np.divmod(term_doc_keys, DOCUMENTS_PER_SEGMENT)
    postings = (
        codes.astype(np.int32),
        doc_indices.astype(np.uint16),
        counts.astype(np.uint32),
    )
    return _PartialIndex(
        documents["doc_id"].to_numpy().copy(), words.per_text, words.distinct, *postings
    )


def _build_segment(partial_indexes: list[_PartialIndex]) -> pa.RecordBatch:
    doc_ids, lengths, terms, codes, local_doc_indices, counts = zip(
        *partial_indexes, strict=True
    )

    def remap_ids(
        mapping: np.ndarray, local_ids: Iterable[np.ndarray], chunks: Iterable
    ) -> np.ndarray:
        starts = lengths_to_offsets(list(map(len, chunks)))
        return np.concatenate(
            [mapping[start:][local] for start, local in zip(starts, local_ids)]
        )

    ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    id_order = np.argsort(ids)
    vocabulary = pa.concat_arrays(terms).dictionary_encode()
    codes = remap_ids(vocabulary.indices.to_numpy(), codes, terms)
    doc_indices = remap_ids(
        np.argsort(id_order).astype("<u2"), local_doc_indices, doc_ids
    )
    order = np.argsort(codes.astype(np.int64) << DOC_INDEX_BITS | doc_indices)
    term_list = pa.ListArray.from_arrays(
        [0, len(vocabulary.dictionary)], vocabulary.dictionary
    )
    arrays = {
        "doc_ids": ids[id_order].astype("<i8"),
        "lengths": lengths[id_order].astype("<i8"),
        "terms": pc.binary_join(term_list, " ")[0].as_buffer(),
        "sizes": np.bincount(codes).astype("<u2"),
        "places": doc_indices[order],
        "counts": np.concatenate(counts)[order].astype("<u4"),
    }
    stats = {
        "first_id": ids.min(),
        "documents": (lengths > 0).sum(),
        "length": lengths.sum(),
    }
    compressed = {
        name: zstandard.compress(values, 1) for name, values in arrays.items()
    }
    return pa.RecordBatch.from_pylist([stats | compressed])
