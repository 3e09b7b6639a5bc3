"""NumPy helpers for the work inside one task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_COLUMNS_PER_BLOCK = 2048


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers one to one. The constants are SplitMix64's finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches of these lengths, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all stretches with these starts and lengths, in a row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Add up integers or flags over consecutive stretches, which may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def merge_by_masks(*parts: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Undo a split: each part has the flags of its places, and a value for each of those."""
    places = np.concatenate([np.flatnonzero(flags) for flags, _ in parts])
    order = np.empty_like(places)
    order[places] = np.arange(len(places))
    return pa.concat_arrays([values for _, values in parts]).take(order)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Put arrays of equal length side by side."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Flag the first element of each stretch of equal values."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """``np.unique`` by sorting, which is several times faster on integers than by hashing."""
    ordered = np.sort(values)
    return ordered[differs_from_previous(ordered)]


def logistic(values: np.ndarray) -> np.ndarray:
    """Turn log-odds into probabilities, without overflow."""
    return np.exp(-np.logaddexp(0.0, -values))


@dataclass(frozen=True)
class ItemSets:
    """``count`` sets as a sparse matrix: set ``owners[i]`` holds ``items[i]``, sorted by item."""

    items: np.ndarray
    owners: np.ndarray
    count: int

    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=self.count)

    def distinct_items(self) -> np.ndarray:
        return self.items[differs_from_previous(self.items)]

    def times(self, items: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """The product with a ``matrix`` that has a row for each of the sorted ``items``."""
        product = np.zeros((self.count, matrix.shape[1]))
        for columns, block in self._blocks(items):
            product += block @ matrix[columns]
        return product

    def overlaps(self, others: "ItemSets") -> np.ndarray:
        """The number of items that each of these sets shares with each of the others."""
        shared = np.intersect1d(
            self.distinct_items(), others.distinct_items(), assume_unique=True
        )
        product = np.zeros((self.count, others.count))
        for (_, own), (_, other) in zip(
            self._blocks(shared), others._blocks(shared), strict=True
        ):
            product += own @ other.T
        return product

    def _blocks(self, items: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """The dense columns of the sorted ``items``, a bounded number at a time."""
        for start in range(0, len(items), _COLUMNS_PER_BLOCK):
            columns = slice(start, start + _COLUMNS_PER_BLOCK)
            wanted = items[columns]
            first = np.searchsorted(self.items, wanted)
            holders = np.searchsorted(self.items, wanted, "right") - first
            column = segment_ids(holders)
            entries = (
                np.arange(len(column))
                + (first - lengths_to_offsets(holders)[:-1])[column]
            )
            block = np.zeros((len(wanted), self.count), np.float32)
            block[column, self.owners[entries]] = 1
            yield columns, block.T
