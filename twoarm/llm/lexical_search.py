"""Exact top-k BM25 search over an inverted index, with integer scores.

The index is partitioned by document rather than by term. Each segment is built in the task that
reads its texts, so no texts or postings are shuffled, and even a term that occurs in every document
has just one short posting list per segment.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    translate,
    xxhash64,
)

from twoarm.frames import TASKS_PER_LANE, named, shuffle_partitions, sum_columns
from twoarm.llm.arrays import differs_from_previous
from twoarm.llm.postings import (
    DOCUMENTS_PER_SEGMENT,
    SEGMENT_SCHEMA,
    Segment,
    segments_of,
)
from twoarm.llm.range_maxima import ImpactLists, Ranking
from twoarm.llm.texts import sanitized_text
from twoarm.scratch import materialize, distribute_package

QUERY_BYTES_PER_BLOCK = 2**20

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BYTES_PER_ENTRY = 24


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: saturation ``k1`` in tenths and length normalization ``b`` in percent.

    In a corpus of N documents and L total terms, a document with n terms has the length norm
    ``m = 100 - b + b * n * N // L``. A term with term frequency tf has the impact
    ``10**9 * tf // (1000 * tf + k1 * m)``, and a term with document frequency df has the IDF weight
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.
    """

    k1: int = 8
    b: int = 75

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative and b must lie between 0 and 100")


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index: its ``segments``, non-empty ``documents`` count and ``length`` in terms.

    The segments are a regular table, independent of queries and scoring parameters. It can be
    saved, appended to with segments for new documents, and reopened with ``of``.
    """

    segments: DataFrame
    documents: int
    length: int

    @classmethod
    def build(
        cls, documents: DataFrame, segment_documents: int = DOCUMENTS_PER_SEGMENT
    ) -> "LexicalIndex":
        """Build an index of all terms in the given (``doc_id``, ``text``) rows.

        A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
        Null and empty texts have no terms and do not count as documents. Rows with a null id are
        dropped, and duplicate rows are indexed as separate documents. Long texts are not truncated,
        other columns are ignored, and empty input yields an empty index.
        """
        if not 0 < segment_documents <= DOCUMENTS_PER_SEGMENT:
            raise ValueError(
                f"a segment holds from 1 to {DOCUMENTS_PER_SEGMENT} documents"
            )
        distribute_package(documents.sparkSession)
        texts = documents.select(
            col("doc_id").cast("bigint"), sanitized_text()
        ).dropna()
        build_segments = partial(segments_of, max_documents=segment_documents)
        return cls.of(materialize(texts.mapInArrow(build_segments, SEGMENT_SCHEMA)))

    @classmethod
    def of(cls, segments: DataFrame) -> "LexicalIndex":
        """Create an index from existing segments."""
        totals = segments.agg(*sum_columns("documents", "length")).fillna(0).first()
        return cls(segments, *totals)

    def search(
        self,
        queries: DataFrame,
        results: int = 10,
        scoring: Bm25 = Bm25(),
        block_bytes: int = QUERY_BYTES_PER_BLOCK,
    ) -> DataFrame:
        """Return the top ``results`` documents for each (``item_id``, ``text``) query.

        The output has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``: the sum of weight
        times impact over the query's terms, including repeats. Only positive scores are returned,
        and ties resolve to the smaller ``doc_id``. Rows with the same id, including null, are
        combined into one query. Null or empty texts match nothing, long texts are not truncated,
        other columns are ignored, and empty input yields no rows.

        Queries are joined to the segments in blocks of about ``block_bytes``, which does not
        affect the results.
        """
        if results < 1:
            raise ValueError("at least one result must be asked for")
        lowercased = translate(sanitized_text(), ascii_uppercase, ascii_lowercase)
        term = explode(regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0)).alias(
            "term"
        )
        query_terms = queries.select(col("item_id").cast("bigint"), term)
        query_terms = materialize(query_terms.groupBy("item_id", "term").count())
        (total_bytes,) = query_terms.selectExpr(
            f"sum(octet_length(term) + {_BYTES_PER_ENTRY})"
        ).first()
        num_blocks = math.ceil((total_bytes or 1) / block_bytes)
        query_terms = query_terms.withColumn(
            "block", pmod(xxhash64("item_id"), num_blocks)
        )

        weighted_terms = query_terms.join(
            self._weights(query_terms, num_blocks), ["block", "term"]
        )
        entry_expr = "struct(item_id, term, weight * count AS weight)"
        joined = _join_query_blocks(
            self.segments, weighted_terms, entry_expr, num_blocks
        )
        rank_fn = partial(
            _rank_partition, results, scoring, self.documents, self.length
        )
        hits = joined.mapInArrow(rank_fn, "item_id bigint, doc_id bigint, score bigint")
        salted_hits = hits.selectExpr(
            "*", f"spark_partition_id() DIV {TASKS_PER_LANE} AS lane"
        )
        top_hits = _select_top_k(
            _select_top_k(salted_hits, results, "item_id", "lane"), results, "item_id"
        )
        return top_hits.select("item_id", "rank", "doc_id", "score")

    def _weights(self, query_terms: DataFrame, num_blocks: int) -> DataFrame:
        """Compute the IDF ``weight`` of each block's terms over all segments, keeping positive ones."""
        vocabularies = self.segments.select("first_id", "terms", "sizes")
        terms = query_terms.select("block", "term").distinct()
        return (
            _join_query_blocks(vocabularies, terms, "term", num_blocks)
            .mapInArrow(
                _count_document_frequencies, "block bigint, term string, holders bigint"
            )
            .groupBy("block", "term")
            .agg(
                *named(
                    ratio=f"double({2 * self.documents + 2}) / (2 * sum(holders) + 1)"
                )
            )
            .selectExpr("block", "term", "floor(1000 * ln(ratio)) AS weight")
            .filter("weight > 0")
        )


def _join_query_blocks(
    segments: DataFrame, query_terms: DataFrame, entry_expr: str, num_blocks: int
) -> DataFrame:
    """Pair every segment with every query block's sorted ``entries``.

    Uses a broadcast join if there is only one block, and a salted sort-merge join otherwise.
    """
    num_salts = 1 if num_blocks == 1 else shuffle_partitions(segments)
    blocks = query_terms.groupBy("block").agg(
        *named(entries=f"sort_array(collect_list({entry_expr}))")
    )
    replicated_blocks = materialize(blocks).selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS lane"
    )
    salted_segments = segments.selectExpr(
        "*",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
        f"pmod(hash(first_id, spark_partition_id()), {num_salts}) AS lane",
    )
    return salted_segments.join(
        replicated_blocks.hint("broadcast" if num_blocks == 1 else "merge"),
        ["block", "lane"],
    )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array, Iterator[Segment]]]:
    """Group consecutive rows by query block, yielding the block id, its entries and its segments."""
    rows = ((batch, row) for batch in batches for row in range(len(batch)))

    def get_block_key(row_ref: tuple[pa.RecordBatch, int]) -> tuple[int, pa.Array]:
        batch, row = row_ref
        return batch["block"][row].as_py(), batch["entries"][row].values

    for (block, entries), group in groupby(rows, get_block_key):
        yield block, entries, (Segment(*row_ref) for row_ref in group)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block, terms, segments in _group_by_block(batches):
        doc_freqs = sum(segment.document_frequencies(terms) for segment in segments)
        columns = {
            "block": np.full(len(terms), block),
            "term": terms,
            "holders": doc_freqs,
        }
        yield pa.record_batch(columns).filter(doc_freqs > 0)


def _rank_partition(
    results: int,
    scoring: Bm25,
    documents: int,
    length: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top documents per query. Hits from earlier segments prune later ones."""
    for _, entries, segments in _group_by_block(batches):
        item_ids = entries.field("item_id")
        terms = entries.field("term").dictionary_encode()
        term_codes = terms.indices.to_numpy()
        weights = entries.field("weight").to_numpy()
        query_codes = item_ids.dictionary_encode("encode").indices.to_numpy()
        query_starts = np.flatnonzero(differs_from_previous(query_codes))
        rankings = [Ranking()] * len(query_starts)
        for segment in segments:
            postings = segment.lists(terms.dictionary)
            # Use Python integers so the product cannot overflow at any corpus size.
            relative_lengths = (
                segment.lengths().astype(object) * (scoring.b * documents) // length
            )
            length_norms = scoring.k1 * (
                100 - scoring.b + relative_lengths.astype(np.int64)
            )
            impacts = (
                10**9
                * postings.counts
                // (1000 * postings.counts + length_norms[postings.places])
            )
            impact_lists = ImpactLists(
                segment.doc_ids(), postings.sizes, postings.places, impacts
            )
            term_to_list = np.full(len(terms.dictionary), -1)
            term_to_list[postings.terms] = np.arange(len(postings.terms))
            for query, (start, stop) in enumerate(
                pairwise([*query_starts, len(entries)])
            ):
                list_indices = term_to_list[term_codes[start:stop]]
                if (in_segment := list_indices >= 0).any():
                    weighted_lists = (
                        list_indices[in_segment],
                        weights[start:stop][in_segment],
                    )
                    rankings[query] = impact_lists.improve(
                        rankings[query], *weighted_lists, results
                    )
        scores, doc_ids = zip(*rankings, strict=True)
        hit_item_ids = item_ids.take(np.repeat(query_starts, list(map(len, scores))))
        columns = [hit_item_ids, np.concatenate(doc_ids), np.concatenate(scores)]
        yield pa.record_batch(columns, ["item_id", "doc_id", "score"])


def _select_top_k(hits: DataFrame, results: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(desc("score"), "doc_id")
    return hits.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= results
    )
