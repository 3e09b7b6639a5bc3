"""A minimal acyclic finite-state transducer (FST) from words to id lists, stored as flat arrays.

Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers" (2001). Each id
is emitted as soon as the input prefix determines it. States with the same remaining inputs and
outputs are then merged, so words share suffixes as well as prefixes.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twoarm.llm.arrays import to_list_array, segment_sums
from twoarm.llm.texts import utf8_bytes

# A word's final arc has this label instead of a byte and targets state 0, the terminal state.
_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1

_Arc = tuple[int, tuple[int, ...], int]


@dataclass(frozen=True)
class Transducer:
    """An FST stored as parallel ``keys``, ``targets`` and ``outputs`` arrays, one entry per arc.

    Arcs are sorted by key, which encodes the source state and label. States are numbered in
    reverse topological order, so the last one is the start state.
    """

    keys: pa.Array
    targets: pa.Array
    outputs: pa.ListArray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> "Transducer":
        """Build a transducer from (word, ids) pairs with distinct words in ascending order.

        Only the states on the previous word's path are unfrozen, and their arcs hold full outputs.
        Freezing a state moves the common prefix of its outputs onto its incoming arc.
        """
        state_ids: dict[tuple[_Arc, ...], int] = {(): 0}
        path: list[list[_Arc]] = [[]]
        prev_word = b""

        def freeze_suffix(depth: int) -> None:
            for label in reversed(prev_word[depth:]):
                arcs = path.pop()
                prefix = arcs[0][1]
                for _, output, _ in arcs[1:]:
                    prefix = prefix[: _common_prefix_length(prefix, output)]
                frozen = tuple(
                    (symbol, output[len(prefix) :], target)
                    for symbol, output, target in arcs
                )
                path[-1].append(
                    (label, prefix, state_ids.setdefault(frozen, len(state_ids)))
                )

        for word, ids in entries:
            if word <= prev_word:
                raise ValueError("words must be distinct, ascending and not empty")
            depth = _common_prefix_length(prev_word, word)
            freeze_suffix(depth)
            path += ([] for _ in word[depth:])
            path[-1].append((_END_LABEL, tuple(ids), 0))
            prev_word = word
        freeze_suffix(0)

        arcs = [
            (state * _NUM_LABELS + label, output, target)
            for state, state_arcs in enumerate([*state_ids, path[0]])
            for label, output, target in sorted(state_arcs)
        ]
        return cls(
            pa.array([key for key, _, _ in arcs], pa.int64()),
            pa.array([target for _, _, target in arcs], pa.int64()),
            pa.array([output for _, output, _ in arcs], pa.list_(pa.int32())),
        )

    @property
    def states(self) -> int:
        return self.keys[-1].as_py() // _NUM_LABELS + 1 if len(self.keys) else 0

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their ids. Traversal is vectorized across words."""
        data, offsets = utf8_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        arc_counts = np.diff(offsets) + 1
        keys = self.keys.to_numpy()
        targets = self.targets.to_numpy()
        matched_arcs = np.full(len(labels), -1)
        starts = offsets + np.arange(len(offsets))
        positions, state = starts[:-1], self.states - 1
        while len(positions) and len(keys):
            search_keys = state * _NUM_LABELS + labels[positions].astype(np.int64)
            arcs = keys[:-1].searchsorted(search_keys)
            is_match = keys[arcs] == search_keys
            matched_arcs[positions[is_match]] = arcs[is_match]
            is_active = is_match & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            state = targets[arcs[is_active]]
        is_known = matched_arcs[starts[1:] - 1] >= 0
        outputs = self.outputs.take(matched_arcs[np.repeat(is_known, arc_counts)])
        lengths = segment_sums(
            pc.list_value_length(outputs).to_numpy(), arc_counts[is_known]
        )
        return is_known, to_list_array(outputs.flatten(), lengths)


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    length = 0
    for left_item, right_item in zip(left, right):
        if left_item != right_item:
            break
        length += 1
    return length
