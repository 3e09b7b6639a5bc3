"""Compute per-line counts and features of a chunk of texts for the quality rules."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twoarm.llm.arrays import (
    differs_from_previous,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from twoarm.llm.texts import Words, code_points

SYMBOLS = "#*$%&|<>"
# Punctuation that is normal in prose, and characters that end a sentence.
PROSE_PUNCTUATION = ".,'’-、。，"
SENTENCE_TERMINATORS = '.!?"”»…。！？'
WINDOW_WORDS = 8

_SHORT_LINE_LENGTH = 40
# The symbol and punctuation ratio at which "marks" saturates, so that all features span [0, 1].
_CLUTTER_THRESHOLD = 0.125
_CHAR_CLASSES = _PLAIN, _CAPITAL, _DIGIT, _SYMBOL, _OTHER_MARK = range(5)


@dataclass(frozen=True)
class Lines:
    """The lines containing at least one word, in order, with per-line ``counts`` and ``features``."""

    texts: pa.Array
    per_text: np.ndarray
    counts: dict[str, np.ndarray]
    features: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        line_lists = pc.split_pattern(texts, "\n")
        words = Words.of(line_lists.flatten())
        has_word = words.per_text > 0
        lines = line_lists.flatten().filter(has_word)
        n_words = words.per_text[has_word]
        lines_per_text = segment_sums(
            has_word, pc.list_value_length(line_lists).to_numpy()
        )
        text_ids = segment_ids(lines_per_text)

        word_chars = segment_sums(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], n_words
        )
        class_counts = _count_char_classes(lines)
        n_repeat_words = segment_sums(
            _flag_repeated_windows(words.codes, np.repeat(text_ids, n_words)), n_words
        )
        repeats_previous_word = ~differs_from_previous(words.codes)
        repeats_previous_word[lengths_to_offsets(n_words)[:-1]] = False
        is_duplicate = _flag_duplicates(text_ids * len(lines) + _factorize(lines))
        last_char = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
        is_first = differs_from_previous(text_ids)
        mark_ratio = (
            class_counts[:, _SYMBOL] + class_counts[:, _OTHER_MARK]
        ) / word_chars
        shortness = _SHORT_LINE_LENGTH / (_SHORT_LINE_LENGTH + word_chars)
        # Compare with the longest line, so a text of only short lines gets no header or footer.
        max_line_chars = np.zeros(len(texts))
        np.maximum.at(max_line_chars, text_ids, word_chars)
        is_header_or_footer = (is_first | np.roll(is_first, -1)) & (
            2 * word_chars < max_line_chars[text_ids]
        )

        counts = {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": class_counts[:, _SYMBOL],
            "n_dup_lines": is_duplicate,
            "n_repeat_words": n_repeat_words,
        }
        features = {
            "constant": np.ones(len(lines)),
            "shortness": shortness,
            "short_frame": shortness * is_header_or_footer,
            "ends_sentence": np.asarray(
                pc.is_in(last_char, pa.array(list(SENTENCE_TERMINATORS)))
            ),
            "marks": np.minimum(mark_ratio / _CLUTTER_THRESHOLD, 1),
            "capitals": class_counts[:, _CAPITAL] / word_chars,
            "digits": class_counts[:, _DIGIT] / word_chars,
            "echoed_words": segment_sums(repeats_previous_word, n_words) / n_words,
            "repeated_words": n_repeat_words / n_words,
            "is_duplicate": is_duplicate,
        }
        return cls(lines, lines_per_text, counts, features)


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {
        "Lu": _CAPITAL,
        "N": _DIGIT,
        "P": _OTHER_MARK,
        "S": _OTHER_MARK,
    }
    categories = map(unicodedata.category, map(chr, range(0x20000)))
    char_classes = [
        class_by_category.get(name) or class_by_category.get(name[0], _PLAIN)
        for name in categories
    ]
    # Unicode planes beyond the first two have no uppercase letters, digits, punctuation or symbols.
    table = np.pad(
        np.array(char_classes, np.uint8), (0, sys.maxunicode + 1 - len(char_classes))
    )
    table[list(map(ord, PROSE_PUNCTUATION))] = _PLAIN
    table[list(map(ord, SYMBOLS))] = _SYMBOL
    return table


def _count_char_classes(lines: pa.Array) -> np.ndarray:
    """Count each line's characters by class, excluding plain characters."""
    characters, lengths = code_points(lines)
    char_classes = _build_char_class_table()[characters]
    positions = np.flatnonzero(char_classes)
    bins = (
        np.searchsorted(np.cumsum(lengths), positions, "right") * len(_CHAR_CLASSES)
        + char_classes[positions]
    )
    return np.bincount(bins, minlength=len(lines) * len(_CHAR_CLASSES)).reshape(
        -1, len(_CHAR_CLASSES)
    )


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, with equal values sharing a code."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    flags = np.ones(len(values), bool)
    flags[np.unique(values, return_index=True)[1]] = False
    return flags


def _flag_repeated_windows(word_codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag the words in every window that occurs more than once in the same text.

    Windows are compared exactly by prefix doubling: each gets a code from the codes of its two
    halves. A window can repeat only if both halves do, so few candidates survive the first round.
    """
    starts = np.arange(len(word_codes))
    codes = word_codes.astype(np.int64)
    width = 1
    while width < WINDOW_WORDS:
        code_by_start = np.full(len(word_codes) + width, -1)
        code_by_start[starts] = codes
        starts = starts[code_by_start[starts + width] >= 0]
        starts = starts[text_ids[starts] == text_ids[starts + width]]
        pair_codes = _factorize(
            code_by_start[starts] * len(word_codes) + code_by_start[starts + width]
        )
        codes = _factorize(text_ids[starts] * len(word_codes) + pair_codes)
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
        width = 2 * width
    flags = np.zeros(len(word_codes), bool)
    for offset in range(WINDOW_WORDS):
        flags[starts + offset] = True
    return flags
