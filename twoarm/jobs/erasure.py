"""Erase devices from a customer's stored days, including rows that only have a hashed device ID."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from twoarm.frames import broadcast_if_small, run_in_parallel, named, sum_columns
from twoarm.functions.hashing import user_key
from twoarm.operators.cleaning import EXPOSURE_LOG, MONEY_COLUMNS, OUTCOME_LOG
from twoarm.operators.skew import look_up
from twoarm.scratch import materialize
from twoarm.sources.catalog_tables import refresh_tables
from twoarm.sources.day_store import LOAD_DAY_KEYS, DayStore, find_outcome_stores
from twoarm.sources.user_buckets import read_bucketed_copies, invalidate_copy

logger = logging.getLogger(__name__)

_DAY_KEYS = ["log_name", "audience", "file_day"]


class UnfinishedErasure(RuntimeError):
    """Raised when erased rows remain on disk in ``folders`` that the library may not delete."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"erased rows remain in {len(folders)} folders, such as {folders[0]}"
        )
        self.folders = folders


class ErasureResult(NamedTuple):
    """Result of ``erase_devices``.

    Attributes:
        days: One row per log, audience and file day that had data, with ``erased_rows``,
            ``erased_users``, and the ``kept_rows`` and ``kept_micros`` remaining in the store. A
            day stored for several events or filters is counted once for each.
        folders_to_clear: Folders that reports no longer read but that still contain erased rows.
    """

    days: DataFrame
    folders_to_clear: list[str]

    def confirmed(self) -> DataFrame:
        """Return ``days``, or raise ``UnfinishedErasure`` if erased rows remain on disk."""
        if self.folders_to_clear:
            raise UnfinishedErasure(self.folders_to_clear)
        return self.days


def erase_devices(
    root: str, devices: DataFrame, id_column: str = "user_id"
) -> ErasureResult:
    """Delete all rows for the given raw device IDs from the exposures and outcomes under ``root``.

    Only days with matching rows are rewritten, and a day that ends up empty still counts as stored.
    Null, duplicate and unknown IDs have no effect.

    Superseded files are deleted if this process wrote them. The library never deletes the output
    of earlier runs or copies bucketed by user, so those folders are logged and returned instead.
    The erasure is complete once the caller has deleted them, which a second run can verify.
    """
    spark = devices.sparkSession
    hashed_ids = devices.select(*named(user_key=user_key(f"`{id_column}`")))
    user_keys = materialize(hashed_ids.dropna().distinct())
    stores = [(EXPOSURE_LOG, DayStore.of_exposures(spark, root))]
    stores += [
        (OUTCOME_LOG, store) for store in find_outcome_stores(spark, root).values()
    ]
    results = run_in_parallel(
        spark, lambda entry: _erase_from_store(*entry, user_keys), stores
    )
    erased_dfs, kept_dfs, folders_by_store = zip(*results, strict=True)

    erased_aggs = named(
        erased_rows="sum(count)", erased_users="count(DISTINCT user_key)"
    )
    kept_totals = (
        reduce(DataFrame.union, kept_dfs)
        .groupBy(*_DAY_KEYS)
        .agg(*sum_columns("kept_rows", "kept_micros"))
    )
    summary = (
        reduce(DataFrame.union, erased_dfs)
        .groupBy(*_DAY_KEYS)
        .agg(*erased_aggs)
        .join(kept_totals, _DAY_KEYS, "full")
    )
    folders_to_clear = sorted(
        folder for store_folders in folders_by_store for folder in store_folders
    )
    for folder, bucketed_df in read_bucketed_copies(spark, root).items():
        if not look_up(
            bucketed_df, user_keys, "user_key", by="ts", how="left_semi"
        ).isEmpty():
            invalidate_copy(spark, folder)
            folders_to_clear.append(folder)
    for folder in folders_to_clear:
        logger.warning("Superseded, but still holds erased rows; delete it: %s", folder)
    return ErasureResult(summary.fillna(0), folders_to_clear)


def _erase_from_store(
    log_name: str, store: DayStore, user_keys: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Erase the given users from one store.

    Returns the erased row counts by day and user, the remaining rows, and the folders to clear.
    """
    day_columns = [f"'{log_name}' AS log_name", "audience", "file_day"]
    matched_rows = look_up(
        store.read_every_load(), user_keys, "user_key", by="ts", how="left_semi"
    )
    match_counts = materialize(matched_rows.groupBy(*LOAD_DAY_KEYS, "user_key").count())
    matched_days = match_counts.select(*LOAD_DAY_KEYS).distinct()
    variants = store.variants() or [store]
    affected_days = [
        materialize(v.own_days().join(matched_days, LOAD_DAY_KEYS, "left_semi"))
        for v in variants
    ]
    for variant, days in zip(variants, affected_days, strict=True):
        if not days.isEmpty():
            remaining_df = look_up(
                variant.read_days(days), user_keys, "user_key", by="ts", how="left_anti"
            )
            variant.write(remaining_df, days)
    refresh_tables(store)
    folders_to_clear = store.discard(matched_days)

    rewritten_days = broadcast_if_small(
        reduce(DataFrame.union, affected_days).select(*LOAD_DAY_KEYS)
    )
    erased_df = match_counts.join(
        rewritten_days, LOAD_DAY_KEYS, "left_semi"
    ).selectExpr(*day_columns, "user_key", "count")
    kept_df = reduce(DataFrame.union, (v.read_days(v.own_days()) for v in variants))
    micros_expr = f"{MONEY_COLUMNS[log_name]} AS kept_micros"
    return (
        erased_df,
        kept_df.selectExpr(*day_columns, "1L AS kept_rows", micros_expr),
        folders_to_clear,
    )
