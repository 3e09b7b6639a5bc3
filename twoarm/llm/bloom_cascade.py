"""Exact set membership over a known universe of keys, using a Bloom filter cascade.

Larisch et al., "CRLite" (2017). The first filter holds the listed keys, the second holds the first
filter's false positives (unlisted keys), the third holds the second's false positives (listed
keys), and so on until a filter has none. This takes a few bytes per listed key, regardless of key
length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    arrow_udf,
    bit_or,
    col,
    concat,
    explode_outer,
    md5,
    pmod,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from twoarm.llm.arrays import to_list_array, splitmix64
from twoarm.scratch import materialize, distribute_package

MAX_CASCADE_BYTES = 256 * 2**20

# Each level costs extra Spark jobs, so this rate is lower than the one that would minimise size.
_FALSE_POSITIVE_RATE = 1 / 16
# Upper bound across all levels, for up to 2**36 times as many unlisted keys as listed ones.
_BYTES_PER_KEY = 8


@dataclass(frozen=True)
class _Layout:
    """Maps keys to bit positions for one level of the cascade."""

    level: int
    words: int
    probes: int

    @classmethod
    def sized_for(cls, level: int, num_keys: int, fp_rate: float) -> "_Layout":
        probes = math.ceil(-math.log2(fp_rate))
        return cls(level, math.ceil(num_keys * probes / math.log(2) / 64), probes)

    def places(self, digests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each probe, yield every key's word index and its bit mask within that word."""
        state = splitmix64(digests[:, 0] + np.uint64(self.level))
        for _ in range(self.probes):
            state = splitmix64(state + digests[:, 1])
            yield ((state >> 6) % self.words).astype(np.int64), 1 << (
                state & 63
            ).astype(np.int64)


@dataclass(frozen=True)
class _BloomFilter:
    layout: _Layout
    bits: np.ndarray

    def passes(self, digests: np.ndarray) -> np.ndarray:
        return np.all(
            [self.bits[word] & mask for word, mask in self.layout.places(digests)], 0
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact for every key in the universe it was built for."""

    levels: tuple[_BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build from two tables with a string column ``key``; nulls and duplicates are ignored.

        The universe is scanned, and only the keys that pass the first filter are shuffled. The
        filters are sent to every executor, so use ``filter_listed_keys`` for a list of unknown size.
        """
        distribute_package(listed.sparkSession)
        included = materialize(_hash_keys(listed).distinct())
        excluded = _hash_keys(universe)
        universe_size = excluded.select(approx_count_distinct("digest")).first()[0]
        levels: list[_BloomFilter] = []
        while num_keys := included.count():
            fp_rate = min(
                _FALSE_POSITIVE_RATE,
                1.0 if levels else num_keys / max(universe_size, 1),
            )
            level = _build_filter(
                _Layout.sized_for(len(levels), num_keys, fp_rate), included
            )
            matches = excluded.filter(cls((level,))._flags(array("digest"))[0])
            false_positives = (
                matches
                if levels
                else matches.distinct().join(included, "digest", "left_anti")
            )
            levels.append(level)
            included, excluded = materialize(false_positives), included
        return cls(tuple(levels))

    def listed_among(self, keys: Column) -> Column:
        """Filter an array of non-null keys to those that are listed."""
        flags = self._flags(transform(keys, _digest))
        return array_compact(zip_with(keys, flags, lambda key, flag: when(flag, key)))

    def _flags(self, digests: Column) -> Column:
        def check_membership(digest_lists: pa.Array) -> pa.Array:
            is_listed = self._contains(_to_uint64_pairs(digest_lists.flatten()))
            return to_list_array(
                is_listed, pc.list_value_length(digest_lists).to_numpy()
            )

        # Marked nondeterministic so Spark does not re-evaluate the UDF in each downstream filter.
        return arrow_udf(check_membership, "array<boolean>").asNondeterministic()(
            digests
        )

    def _contains(self, digests: np.ndarray) -> np.ndarray:
        """Return a mask of the listed keys: those that pass an odd number of consecutive levels."""
        is_listed = np.zeros(len(digests), bool)
        active = np.arange(len(digests))
        for level in self.levels:
            active = active[level.passes(digests[active])]
            is_listed[active] ^= True
        return is_listed


def filter_listed_keys(
    df: DataFrame, listed: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> DataFrame:
    """Filter each row's ``keys`` array to exactly the values in the ``key`` column of ``listed``.

    A list whose cascade could exceed ``max_bytes`` is sharded by hash. Each shard gets its own
    cascade and its own pass over ``df``, so that executors hold only one cascade at a time.
    """
    num_shards = max(math.ceil(listed.count() * _BYTES_PER_KEY / max_bytes), 1)

    def is_in_shard(key: Column) -> Column:
        return pmod(xxhash64(key), num_shards) == shard

    for shard in range(num_shards):
        df = materialize(df) if shard else df
        shard_keys = F.filter("keys", is_in_shard)
        universe = df.select(explode_outer(shard_keys).alias("key"))
        cascade = BloomCascade.build(listed.filter(is_in_shard(col("key"))), universe)
        other_keys = F.filter("keys", lambda key: ~is_in_shard(key))
        df = df.withColumn("keys", concat(other_keys, cascade.listed_among(shard_keys)))
    return df


def _digest(key: Column) -> Column:
    return unhex(md5(key))


def _hash_keys(keys: DataFrame) -> DataFrame:
    return keys.filter("key IS NOT NULL").select(_digest(col("key")).alias("digest"))


def _to_uint64_pairs(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)


def _build_filter(layout: _Layout, digests: DataFrame) -> _BloomFilter:
    """Build a Bloom filter on the executors, collecting only the aggregated words to the driver."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, mask in layout.places(_to_uint64_pairs(batch["digest"])):
                yield pa.record_batch({"word": word, "mask": mask})

    masks = digests.mapInArrow(compute_bit_masks, "word bigint, mask bigint")
    words = masks.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(layout.words, np.int64)
    bits[words["word"].to_numpy()] = words["mask"].to_numpy()
    return _BloomFilter(layout, bits)
