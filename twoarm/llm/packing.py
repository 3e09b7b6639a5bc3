"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Pieces are placed with the heuristic of Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing" (2006), which keeps bins (sequences) open with varied gap sizes for later pieces to fill.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, pmod, sort_array, struct, xxhash64

from twoarm.frames import named
from twoarm.llm.arrays import lengths_to_offsets, segment_ids
from twoarm.llm.texts import runs, sanitized_text
from twoarm.llm.tokenizing import encoder_for
from twoarm.scratch import materialize, distribute_package

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 50_000

_BYTES_PER_CHUNK = 2 * 2**20
_TEXTS_PER_CHUNK = 10_000
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "serial bigint, sequence_id bigint, offset bigint"
_MISSING_GAP_COST = 2**40
_LAST_RESORT_COST = _MISSING_GAP_COST // 2


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_path`` must be readable from
    every executor. ``by_words`` selects the faster ``WordEncoder`` for compatible tokenizers.

    A null or empty text yields one piece containing ``eos_id``. Long texts are not truncated, each
    duplicate row gets its own pieces, null ids are passed through, other columns are ignored, and
    empty input returns no rows.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_path, by_words)
        for batch in batches:
            for chunk in runs(batch["text"], _BYTES_PER_CHUNK, _TEXTS_PER_CHUNK):
                ids, counts = encoder.encode(batch["text"][chunk])
                with_eos = np.insert(ids, np.cumsum(counts), eos_id).astype(
                    "<u4", copy=False
                )
                yield _build_piece_batch(
                    batch["doc_id"][chunk],
                    with_eos,
                    counts.astype(np.int64) + 1,
                    capacity,
                )

    distribute_package(documents.sparkSession)
    return documents.select(col("doc_id").cast("bigint"), sanitized_text()).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding each row's ``sequence_id`` and ``offset``.

    A sequence holds at most ``capacity`` tokens, and its pieces are contiguous from offset 0. Rows
    are hash-partitioned evenly, regardless of content, into groups of about ``pieces_per_group``
    that are packed independently; only lengths are sent to the packer. Duplicate rows are placed
    separately.

    Existing ``sequence_id`` and ``offset`` columns are replaced and all others are kept. A row gets
    nulls if its length is null or not between 1 and ``capacity``. Empty input returns no rows.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("serial")
        row_ids = group["serial"].to_numpy()
        bin_ids, offsets = _choose_best_packing(group["length"].to_numpy(), capacity)
        return pa.table(
            {"serial": row_ids, "sequence_id": row_ids[bin_ids], "offset": offsets}
        )

    distribute_package(pieces.sparkSession)
    columns = named(row="struct(*)", serial="monotonically_increasing_id()")
    rows = materialize(pieces.drop("sequence_id", "offset").select(*columns))
    num_groups = max(1, math.ceil(rows.count() / pieces_per_group))
    placements = (
        rows.select(
            "serial", "row.length", pmod(xxhash64("serial"), num_groups).alias("group")
        )
        .filter(col("length").between(1, capacity))
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )
    return rows.join(placements, "serial", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, open_eagerly: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order and return each piece's bin id and offset.

    A bin's id is the index of its first piece. Each placement minimizes the sum, over all gap
    sizes, of the squared number of open bins with that gap. Ties go to the tightest fit. If
    ``open_eagerly`` is false, a new bin is opened only when the piece fits in no open bin.
    """
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the sum when a bin is removed from or added to a gap size. Empty and full bins do
    # not count.
    remove_cost = np.full(capacity + 1, _MISSING_GAP_COST)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity], add_cost[0] = 0 if open_eagerly else _LAST_RESORT_COST, 0
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece, length in enumerate(lengths.tolist()):
        new_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        gap = new_gap + length
        bin_id = piece if gap == capacity else bins_by_gap[gap].pop()
        bin_ids[piece], offsets[piece] = bin_id, capacity - gap
        bins_by_gap[new_gap].append(bin_id)
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(bins_by_gap[changed_gap])
            remove_cost[changed_gap] = 1 - 2 * count if count else _MISSING_GAP_COST
            add_cost[changed_gap] = 1 + 2 * count
    return bin_ids, offsets


def _choose_best_packing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Try two sum-of-squares strategies and return the packing with fewer bins.

    Longest-first order with lazy bin opening works best when there are short pieces to fill the
    gaps. When lengths are similar, random order with eager opening packs more tightly.
    """
    placements = []
    longest_first = np.argsort(-lengths, kind="stable")
    shuffled = np.random.default_rng(0).permutation(longest_first)
    for order, open_eagerly in ((longest_first, False), (shuffled, True)):
        bin_ids, offsets = pack_sum_of_squares(lengths[order], capacity, open_eagerly)
        inverse_order = np.argsort(order)
        placements.append((order[bin_ids][inverse_order], offsets[inverse_order]))
    return min(placements, key=lambda placement: np.count_nonzero(placement[1] == 0))


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-token_counts // capacity)
    doc_indices = segment_ids(pieces_per_doc)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(pieces_per_doc)[doc_indices]
    )
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths * 4).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
