"""Task-local byte-level BPE: pre-tokenize texts, encode words as token ids, and decode ids.

Follows Sennrich et al., "Neural Machine Translation of Rare Words with Subword Units" (2016),
applied to bytes as in Radford et al. (2019). Vocabularies use the ``tokenizers`` file format.
"""

import heapq
import json
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from twoarm.llm.arrays import to_list_array, lengths_to_offsets, merge_by_masks
from twoarm.llm.texts import Words, utf8_bytes

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Words up to this many bytes use the vectorized merge; longer ones are merged one by one with a heap.
SHORT_WORD_BYTES = 32

# English contraction suffixes, which are split off as separate words.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_LETTER, _NUMBER, _SIGN, _BLANK = range(1, 5)
_CHAR_CLASS_CACHE = np.zeros(0x110000, np.uint8)
_NO_MERGE = 2**31 - 1


@dataclass(frozen=True)
class BytePairs:
    """A byte-level BPE vocabulary and its merge rules.

    Attributes:
        tokens: The bytes of each token, indexed by token id.
        pairs: The packed token id pair of each merge rule, ordered by rank.
        merged: The token id that each merge rule produces.
        of_byte: The token id of each single byte.
        special: The ids of special tokens, which are never split wherever they occur.
    """

    tokens: pa.Array
    pairs: pa.Array
    merged: pa.Array
    of_byte: pa.Array
    special: pa.Array

    @classmethod
    def from_file(cls, path: str) -> "BytePairs":
        """Load a tokenizer file. Raise ValueError unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        token_bytes = {
            id_: bytes(map(char_to_byte.__getitem__, token))
            for token, id_ in vocab.items()
        }
        added_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        token_bytes |= added_tokens
        rules = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merges = {
            vocab[left] << 32 | vocab[right]: vocab[left + right]
            for left, right in rules
        }
        return cls(
            pa.array(
                [token_bytes.get(id_, b"") for id_ in range(max(token_bytes) + 1)],
                pa.binary(),
            ),
            pa.array(merges, pa.int64()),
            pa.array(merges.values(), pa.int32()),
            pa.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                pa.int32(),
            ),
            pa.array(added_tokens, pa.int32()),
        )

    def split(self, texts: pa.Array) -> Words:
        """Pre-tokenize texts into words. Merges never cross a word boundary.

        A word is a run of letters, digits or other symbols with an optional leading space, a run
        of whitespace, a contraction or a special token.
        """
        data, _ = utf8_bytes(texts)
        joined = data.tobytes().decode()
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        characters = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        special_spans = self._special_spans(joined, offsets)
        is_hard_boundary = np.zeros(len(characters) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[np.array(special_spans, int)] = (
            True
        )

        char_classes = _classify_characters(characters)
        class_changes = (char_classes[1:] != char_classes[:-1]) & ~is_hard_boundary[
            1:-1
        ]
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= class_changes & (characters[:-1] != ord(" "))
        is_boundary[:-2] |= class_changes & (char_classes[:-1] == _BLANK)
        for start, stop in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_boundary[start] and not is_hard_boundary[start + 1 : stop].any():
                is_boundary[start + 1], is_boundary[stop] = False, True
        for start, stop in special_spans:
            is_boundary[start + 1 : stop] = False

        boundaries = np.flatnonzero(is_boundary)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        buffers = pa.py_buffer(byte_offsets[boundaries].astype(np.int32)), pa.py_buffer(
            data
        )
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        return Words(
            words.dictionary,
            words.indices.to_numpy(),
            np.diff(boundaries.searchsorted(offsets)),
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words as token ids, merging the lowest-rank pair first, leftmost on ties."""
        special_ids = self.special.take(pc.index_in(words, self._special_texts))
        is_regular = np.asarray(special_ids.is_null())
        is_short = pc.binary_length(words).to_numpy() <= SHORT_WORD_BYTES
        long_words = words.filter(is_regular & ~is_short).to_pylist()
        return merge_by_masks(
            (
                ~is_regular,
                to_list_array(
                    special_ids.drop_null(), np.ones((~is_regular).sum(), int)
                ),
            ),
            (
                is_regular & is_short,
                self._merge_side_by_side(words.filter(is_regular & is_short)),
            ),
            (
                is_regular & ~is_short,
                pa.array(map(self._merge_by_heap, long_words), TOKEN_IDS_TYPE),
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text, skipping null and unknown ids and replacing invalid UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        indices = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.tokens)), flat_ids, len(self.tokens)
        )
        data, offsets = utf8_bytes(self._tokens_and_nothing.take(indices))
        text_offsets = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        texts = (
            part.tobytes().decode(errors="replace")
            for part in np.split(data, text_offsets)[1:-1]
        )
        return pa.array(texts, pa.string())

    def _merge_side_by_side(self, words: pa.Array) -> pa.ListArray:
        """Encode all words at once, applying one merge per word in each iteration.

        ``ranks[i]`` is the merge rank of the pair ``(ids[i], ids[i + 1])``.
        """
        data, offsets = utf8_bytes(words)
        ids = self.of_byte.to_numpy()[data]
        offsets = offsets.astype(np.int64)
        ranks = self._ranks(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = _NO_MERGE
        while len(ids):
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            has_merge = best >> 32 != _NO_MERGE
            if not has_merge.any():
                break
            rank, pos = np.divmod(best[has_merge], 2**32)
            ids[pos] = self.merged.to_numpy()[rank]
            keep_mask = np.ones(len(ids), bool)
            keep_mask[pos + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            ids = ids[keep_indices]
            ranks = ranks[keep_indices]
            pos = pos - np.arange(len(pos))
            offsets -= lengths_to_offsets(has_merge)
            for left in (pos - 1, pos):
                ranks[left] = self._ranks(ids[left], ids.take(left + 1, mode="clip"))
            ranks[offsets[1:] - 1] = _NO_MERGE
        return to_list_array(ids, np.diff(offsets))

    def _merge_by_heap(self, word: str) -> list[int]:
        rules = self._rules
        ids = [
            -1,
            *self.of_byte.to_numpy()[np.frombuffer(word.encode(), np.uint8)].tolist(),
            -1,
        ]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rule(pos: int) -> tuple[int, int] | None:
            return rules.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rule, pos) for pos in range(len(ids) - 1) if (rule := get_rule(pos))
        )
        while heap:
            rule, pos = heapq.heappop(heap)
            if rule is get_rule(pos):
                ids[pos], ids[next_pos[pos]] = rule[1], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left in (prev_pos[pos], pos):
                    if rule := get_rule(left):
                        heapq.heappush(heap, (rule, left))
        return [id_ for id_ in ids if id_ >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self._by_pair.get_indexer(left.astype(np.int64) << 32 | right) & _NO_MERGE
        )

    def _special_spans(self, joined: str, offsets: np.ndarray) -> list[tuple[int, int]]:
        present = [text for text in self._special_texts.to_pylist() if text in joined]
        if not present:
            return []
        pattern = re.compile(
            "|".join(map(re.escape, sorted(present, key=len, reverse=True)))
        )
        return [
            m.span()
            for span in zip(offsets, offsets[1:])
            for m in pattern.finditer(joined, *span)
        ]

    @cached_property
    def _by_pair(self) -> pd.Index:
        return pd.Index(self.pairs.to_numpy())

    @cached_property
    def _rules(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.to_pylist(), enumerate(self.merged.to_pylist()), strict=True)
        )

    @cached_property
    def _special_texts(self) -> pa.Array:
        return self.tokens.take(self.special).cast(pa.string())

    @cached_property
    def _tokens_and_nothing(self) -> pa.Array:
        return pa.concat_arrays([self.tokens, pa.array([b""])])


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Visible Latin-1 characters represent themselves; other bytes are assigned in order from U+0100.
    """
    visible = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
    remapped = enumerate(sorted(set(range(256)) - set(visible)), 0x100)
    return {chr(byte): byte for byte in visible} | {
        chr(code): byte for code, byte in remapped
    }


def _classify_characters(characters: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Uncached code points are probed with ``tokenizers``, whose Unicode version may differ from ours.
    """
    char_classes = _CHAR_CLASS_CACHE.take(characters)
    if char_classes.all():
        return char_classes
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code in np.unique(characters[char_classes == 0]).tolist():
        probes = ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!"))
        matches = (
            char_class
            for char_class, probe in probes
            if len(pre_tokenize(probe + chr(code))) == 1
        )
        _CHAR_CLASS_CACHE[code] = next(matches, _BLANK)
    return _CHAR_CLASS_CACHE.take(characters)
