import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    edge_case_rows,
    tokenizer_path,
)
from tests.support import assert_same_rows, rows_of
from twoarm.frames import create_local_df
from twoarm.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_sum_of_squares,
)
from twoarm.llm.tokenizing import TextEncoder, WordEncoder

EDGE_CASE_FRAGMENTS = [
    *"aAsZ.,'!1 \n\t\x0b\x1c\u00a0\u0301\u0307éİΣ🍂",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoders():
    return TextEncoder(tokenizer_path()), WordEncoder(tokenizer_path(), max_words=50)


def assert_contiguous(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and within capacity.

    Return the number of sequences.
    """
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    expected, actual = (
        [ids.tolist() for ids in e.encode(pa.array(texts))] for e in encoders
    )
    assert actual == expected


@given(st.lists(st.integers(1, 12), min_size=1, max_size=60), st.booleans())
def test_each_placement_minimizes_sum_of_squares(lengths, always_allow_new_bin):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    bin_ids, offsets = pack_sum_of_squares(np.array(lengths), 12, always_allow_new_bin)
    assert_contiguous(zip(bin_ids, offsets, lengths), 12)
    gaps = {}
    for piece, (length, bin_id) in enumerate(zip(lengths, bin_ids)):
        can_open_bin = always_allow_new_bin or max(gaps.values(), default=0) < length
        candidates = gaps | ({piece: 12} if can_open_bin else {})
        min_cost = min(
            sum_of_squares(gaps | {i: gap - length})
            for i, gap in candidates.items()
            if gap >= length
        )
        gaps[bin_id] = candidates[bin_id] - length
        assert sum_of_squares(gaps) == min_cost


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packing(spark, name, by_words):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    for doc_id, text, _, _ in edge_case_rows():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 256)):
            expected.append((doc_id, piece, start, ids[start : start + 256].tobytes()))

    pieces = tokenize_and_split(
        make_edge_case_documents(spark), tokenizer_path(name), 256, by_words=by_words
    )
    packed_df = pack_pieces(pieces, 256)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    actual = [
        (
            *row[:3],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    assert sum(map(len, sequences.values())) == sum(len(ids) for *_, ids in expected)


def test_groups_pack_efficiently_with_disjoint_sequence_ids(strained_spark):
    lengths = np.random.default_rng(0).integers(1, 1200, 20_000).tolist()
    pieces = create_local_df(
        strained_spark, ([7, n] for n in lengths), "doc_id int, length bigint"
    )
    placements = rows_of(
        pack_pieces(pieces, pieces_per_group=5000), "sequence_id", "offset", "length"
    )
    assert len(placements) == len(lengths)
    assert assert_contiguous(placements, 2048) <= 1.01 * math.ceil(sum(lengths) / 2048)


def test_pieces_of_similar_length_pack_efficiently(spark):
    lengths = np.random.default_rng(0).integers(400, 900, 20_000).tolist()
    pieces = create_local_df(spark, ([n] for n in lengths), "length bigint")
    placements = rows_of(pack_pieces(pieces), "sequence_id", "offset", "length")
    assert assert_contiguous(placements, 2048) <= 1.02 * sum(lengths) / 2048


def test_handles_invalid_lengths_conflicting_columns_and_empty_input(spark):
    rows = [(length, "x", "y", "z") for length in (None, 0, 9, 8)]
    pieces = create_local_df(
        spark, rows, "length int, offset string, serial string, row string"
    )
    assert rows_of(pack_pieces(pieces, 8), "length", "offset", "serial", "row") == [
        (None, None, "y", "z"),
        (0, None, "y", "z"),
        (8, 0, "y", "z"),
        (9, None, "y", "z"),
    ]
    assert pack_pieces(
        tokenize_and_split(make_documents(spark, []), tokenizer_path())
    ).isEmpty()


def test_ties_are_broken_by_best_fit():
    bin_ids, offsets = pack_sum_of_squares(np.array([60, 70, 25]), 100)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 1], [0, 0, 70])
