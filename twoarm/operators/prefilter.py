"""Filter out most outcomes of unmarked users at scan time, before any shuffle.

Most of an app's buyers are not enrolled in a given test. A Bloom filter of the marked users needs
1.5 bytes per user, whereas broadcasting the exact keys would need tens. It has no false negatives,
and the downstream join removes the few false positives.

Spark only injects its own runtime Bloom filter if the build side is a plain scan of a few
megabytes, and merges it in a single task. This filter is built in parallel and stored as a table
of pages that can be probed from SQL.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from twoarm.frames import estimated_bytes, named
from twoarm.operators.cleaning import IS_MARK
from twoarm.scratch import materialize

PREFILTER_SETTING = "spark.twoarm.prefilterBytes"
DEFAULT_PREFILTER_BYTES = 256 * 2**20
MAX_FILTER_BYTES = 256 * 2**20

_BITS_PER_KEY = 12
_WORDS_PER_PAGE = 512
_PAGE_BYTES = 8 * _WORDS_PER_PAGE
_MAX_PROBES = 5


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) of ``words`` longs in ``pages``.

    All ``probes`` bits for a key are in the same word, so a membership test takes one lookup.
    """

    pages: DataFrame
    words: int
    probes: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter on the ``key`` column with a false positive rate of about 1%.

        If the size is capped by ``max_bytes``, that rate rises, but there are no false negatives.
        """
        digests = materialize(df.selectExpr(f"xxhash64({key}) AS digest").distinct())
        num_keys = max(digests.count(), 1)
        num_pages = math.ceil(
            min(num_keys * _BITS_PER_KEY / 8, max_bytes) / _PAGE_BYTES
        )
        num_words = num_pages * _WORDS_PER_PAGE
        num_probes = min(math.ceil(32 * num_words / num_keys), _MAX_PROBES)
        pages = (
            digests.selectExpr(
                f"pmod(digest, {num_words}) AS word",
                f"{_mask('digest', num_probes)} bits",
            )
            .union(df.sparkSession.range(num_words).selectExpr("id", "0L"))
            .groupBy("word")
            .agg(*named(bits="bit_or(bits)"))
            .groupBy(*named(filter_page=f"word DIV {_WORDS_PER_PAGE}"))
            .agg(
                *named(filter_words="sort_array(collect_list(struct(word, bits))).bits")
            )
        )
        return cls(materialize(pages), num_words, num_probes)

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key might be in the filter, unchanged and without a shuffle."""
        word_index = f"pmod(xxhash64({key}), {self.words})"
        mask = _mask(f"xxhash64({key})", self.probes)
        might_contain = f"""filter_page = {word_index} DIV {_WORDS_PER_PAGE}
            AND {mask} & ~filter_words[int({word_index} % {_WORDS_PER_PAGE})] = 0"""
        # Safe to broadcast: the total size of the pages is capped by ``max_bytes``.
        return df.join(broadcast(self.pages), expr(might_contain), "left_semi")


def bloom_filter_outcomes(
    outcomes: DataFrame,
    exposures: DataFrame,
    user_col: str = "user_key",
    wanted: bool | None = None,
) -> DataFrame:
    """If ``wanted``, keep only the outcomes of marked users, plus a few false positives.

    Building the filter costs an extra scan of the marks, so by default it is only applied when the
    outcomes are at least ``spark.twoarm.prefilterBytes``. Smaller inputs are returned unchanged.
    """
    if wanted is None:
        min_bytes = outcomes.sparkSession.conf.get(
            PREFILTER_SETTING, str(DEFAULT_PREFILTER_BYTES)
        )
        wanted = estimated_bytes(outcomes) >= int(min_bytes)
    if not wanted:
        return outcomes
    return BloomFilter.of(exposures.filter(IS_MARK), user_col).narrow(
        outcomes, user_col
    )


def _mask(digest: str, num_probes: int) -> str:
    """Return SQL for a bitmask with one bit per probe, indexed by the digest's top 6-bit groups."""
    positions = (
        f"int(shiftrightunsigned({digest}, {58 - 6 * n}) & 63)"
        for n in range(num_probes)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in positions)})"
