"""Mitigate data skew by salting hot keys.

Placeholder IDs and bots can account for a third of a log. Aggregations tolerate this because they
combine map-side, but a join or window by user would send all those rows to a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from twoarm.frames import SMALL_TABLE_ROWS, is_small, shuffle_partitions
from twoarm.functions.literals import is_in, lookup

HOT_ROWS_SETTING = "spark.twoarm.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 50
_SPLITS_PER_PARTITION = 2
_MAX_COPIES_PER_ROW = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``column`` and the number of salt buckets (``parts``) for each.

    Salt the skewed side with ``scatter``, ``replicate`` the side with few rows per key, then join
    or partition on ``with_part(keys)``. The choice of hot keys affects only data distribution,
    never the result, and all three methods are no-ops when there are no hot keys.
    ``is_stored`` indicates that the inputs were already salted and replicated when written.
    """

    column: str
    parts: Mapping[str | int, int]
    is_stored: bool = False

    @classmethod
    def find(cls, df: DataFrame, column: str) -> "HotKeys":
        """Sample ``df`` to detect keys that would each fill at least half a shuffle partition.

        There are at most twice as many hot keys as partitions. Keys with fewer rows than
        ``spark.twoarm.hotKeyRows`` are not worth salting. Every input is sampled, because skewed
        data compresses so well that file size is not a useful indicator.
        """
        min_rows = int(
            df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
        )
        total_buckets = _SPLITS_PER_PARTITION * shuffle_partitions(df)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        key_counts = dict(
            df.selectExpr(column)
            .sample(fraction, seed=0)
            .filter(f"{column} IS NOT NULL")
            .rollup(column)
            .count()
            .filter(f"count >= {min_rows * fraction}")
            .orderBy(expr("-count"))
            .take(total_buckets + 1)
        )
        bucket_size = key_counts.pop(None, 0) / total_buckets
        buckets_per_key = {
            key: math.ceil(count / bucket_size) for key, count in key_counts.items()
        }
        return cls(
            column, {key: count for key, count in buckets_per_key.items() if count > 1}
        )

    def scatter(self, events: DataFrame, by: str = "ts") -> DataFrame:
        """Add the salt column ``part`` by hashing ``by``, which should vary within each hot key.

        The hash includes the input partition ID to spread duplicate rows. No randomness is used,
        so a retried task assigns the same salts.
        """
        if self.is_stored or not self.parts:
            return events
        salt = f"pmod(hash({by}, spark_partition_id()), {self._part_count()})"
        return events.selectExpr("*", f"{salt} AS part")

    def replicate(self, users: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key across all of its salt buckets."""
        if self.is_stored or not self.parts:
            return users
        return users.selectExpr(
            "*", f"explode(sequence(0, {self._part_count()} - 1)) AS part"
        )

    def with_part(self, keys: Sequence[str]) -> list[str]:
        """Return the join or partition keys, including the salt column if there are hot keys."""
        return [*keys, "part"] if self.parts else list(keys)

    def with_stored_part(self, keys: Sequence[str]) -> list[str]:
        """Return the grouping keys to use before ``replicate``, including any stored salt."""
        return self.with_part(keys) if self.is_stored else list(keys)

    def is_hot(self) -> str:
        """Return a SQL predicate that matches rows with a hot key."""
        return is_in(self.column, self.parts)

    def is_first_part(self) -> str:
        """Return a SQL predicate that matches exactly one copy of each replicated row."""
        return "part = 0" if self.parts else "true"

    def _part_count(self) -> str:
        return f"int({lookup(self.column, self.parts, default=1)})"


def join_to_users(
    events: DataFrame,
    users: DataFrame,
    user_col: str = "user_key",
    how: str = "inner",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join timestamped events to users on ``scope`` and the user key, salting hot users.

    ``how`` must be a join type that is evaluated per event: inner, left, left_semi or left_anti.
    """
    hot_keys = HotKeys.find(events, user_col)
    join_keys = hot_keys.with_part([*scope, user_col])
    return (
        hot_keys.scatter(events)
        .join(hot_keys.replicate(users), join_keys, how)
        .drop("part")
    )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys by hashing ``by``."""
    hot_keys = HotKeys.find(df, key)
    return (
        hot_keys.scatter(df, by)
        .join(hot_keys.replicate(lookup_df), hot_keys.with_part([key]), how)
        .drop("part")
    )


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    by: str,
    how: str = "inner",
    max_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Broadcast join a narrow lookup table, falling back to ``join_salted`` above ``max_rows``."""
    if is_small(lookup_df, max_rows):
        return df.join(broadcast(lookup_df), key, how)
    return join_salted(df, lookup_df, key, by, how)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing very large counts across tasks."""
    offsets = (
        f"explode(sequence(0L, {count_col} - 1, {_MAX_COPIES_PER_ROW})) AS first_copy"
    )
    return (
        df.filter(f"{count_col} > 0")
        .selectExpr("*", offsets)
        .repartition(shuffle_partitions(df))
        .selectExpr(
            "*",
            f"explode(sequence(1L, least({count_col} - first_copy, {_MAX_COPIES_PER_ROW}))) AS copy",
        )
        .drop(count_col, "first_copy", "copy")
    )
