"""Migrate days stored in legacy layouts to a single compact schema per log.

Their raw files no longer exist and most of these days hold only hashed ids, so the compact schemas
have no ``user_id``.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from twoarm.frames import (
    broadcast_if_small,
    iter_sorted_rows,
    run_in_parallel,
    create_local_df,
)
from twoarm.functions.hashing import user_key
from twoarm.functions.literals import literal
from twoarm.functions.parsing import parse_time
from twoarm.operators.cleaning import (
    EXPOSURE_LOG,
    OUTCOME_LOG,
    OUTCOME_SCHEMA,
    PURCHASE,
)
from twoarm.scratch import materialize
from twoarm.sources.catalog_tables import refresh_tables
from twoarm.sources.daily_files import DAY_KEYS
from twoarm.sources.day_store import UPGRADED_VARIANT, DayStore, find_outcome_stores

_NUMBER_CONVERTERS = dict.fromkeys(
    ("int", "bigint", "double"), "try_cast({} AS bigint)".format
)
_TIME_CONVERTERS = {
    "string": lambda column: f"unix_seconds({parse_time(column)})",
    "timestamp": "unix_seconds({})".format,
    "timestamp_ntz": lambda column: f"unix_seconds({parse_time(f'string({column})')})",
    **_NUMBER_CONVERTERS,
}
_ARM_CONVERTERS = {"string": "{} <=> 'test'".format, "boolean": str}

# Target column -> (candidate source column names, converter for each source type).
_FILE_COLUMNS = {
    "audience": (["audience"], {"string": str}),
    "file_day": (["file_day"], {"date": str}),
}
_EVENT_COLUMNS = {
    "ts": (["ts"], _TIME_CONVERTERS),
    "user_key": (
        ["user_key", "user_hash", "user_id"],
        {"string": user_key, "bigint": str},
    ),
}
_COMPACT_COLUMNS = {
    EXPOSURE_LOG: {
        **_FILE_COLUMNS,
        **_EVENT_COLUMNS,
        "is_test": (["is_test", "ab_test_group"], _ARM_CONVERTERS),
        "campaign_id": (["campaign_id"], _NUMBER_CONVERTERS),
        "cost_micros": (["cost_micros", "cost_eur"], _NUMBER_CONVERTERS),
        "event_type": (["event_type"], {"string": str}),
    },
    OUTCOME_LOG: {
        **_FILE_COLUMNS,
        "revenue_event": (["revenue_event"], {"string": str}),
        **_EVENT_COLUMNS,
        "revenue_micros": (["revenue_micros", "revenue_eur"], _NUMBER_CONVERTERS),
        "upstream_deduped": (
            ["upstream_deduped", "appsflyer_deduplicated"],
            {"boolean": "{} IS TRUE".format},
        ),
    },
}
_COLUMN_DEFAULTS = {"upstream_deduped": "false", "revenue_event": literal(PURCHASE)}


def to_compact_layout(df: DataFrame, log_name: str = EXPOSURE_LOG) -> DataFrame:
    """Convert each column based on the source schema, keeping all rows and dropping unknown columns.

    Idempotent: a compact table is returned unchanged, and hashed ids are never rehashed. Outcomes
    without a ``revenue_event`` column default to purchases.
    """
    dtypes = dict(df.dtypes)
    columns = []
    for target, (names, converters) in _COMPACT_COLUMNS[log_name].items():
        candidates = (
            converters[dtypes[name]](name)
            for name in names
            if dtypes.get(name) in converters
        )
        expr = next(candidates, _COLUMN_DEFAULTS.get(target))
        if expr is None:
            raise ValueError(f"unknown layout: nothing in {df.dtypes} gives {target}")
        columns.append(f"{expr} AS {target}")
    return df.selectExpr(*columns)


def union_layouts(
    tables: Iterable[DataFrame], log_name: str = EXPOSURE_LOG
) -> DataFrame:
    """Convert one log's tables, in any mix of layouts, to the compact schema and union them."""
    return reduce(
        DataFrame.union, (to_compact_layout(table, log_name) for table in tables)
    )


def upgrade_store(
    tables: Iterable[DataFrame], root: str, log_name: str = EXPOSURE_LOG
) -> DataFrame:
    """Run ``migrate_days`` and return all of the log's stored rows in the compact schema."""
    compact_df = union_layouts(tables, log_name)
    migrate_days([compact_df], root, log_name)
    if log_name == EXPOSURE_LOG:
        return (
            DayStore.of_exposures(compact_df.sparkSession, root)
            .read()
            .select(*compact_df.columns)
        )
    return _read_all_outcomes(compact_df.sparkSession, root).select(*compact_df.columns)


def migrate_days(
    tables: Iterable[DataFrame], root: str, log_name: str = EXPOSURE_LOG
) -> None:
    """Write legacy tables to a customer's store, by audience, day and, for outcomes, revenue event.

    Reports then read these days like any other and never look for their raw files. Days that are
    already migrated are skipped, so that data erased from them since is not restored.
    """
    compact_df = union_layouts(tables, log_name)
    if log_name == EXPOSURE_LOG:
        compact_df = compact_df.withColumn("revenue_event", lit(""))
    days = materialize(compact_df.select("revenue_event", *DAY_KEYS).distinct())

    def migrate_event(event: str) -> None:
        store = get_upgraded_day_store(compact_df.sparkSession, root, log_name, event)
        is_event = col("revenue_event") == event
        pending_days = (
            days.filter(is_event)
            .join(store.days(), DAY_KEYS, "left_anti")
            .select(*DAY_KEYS)
        )
        if not pending_days.isEmpty():
            event_df = compact_df.filter(is_event).drop("revenue_event")
            store.write(
                event_df.join(broadcast_if_small(pending_days), DAY_KEYS, "left_semi"),
                pending_days,
            )
        refresh_tables(store)

    events = iter_sorted_rows(days.select("revenue_event").distinct())
    run_in_parallel(
        compact_df.sparkSession, migrate_event, (event for (event,) in events)
    )


def get_upgraded_day_store(
    spark: SparkSession, root: str, log_name: str, event: str | None
) -> DayStore:
    """Return a customer's store of migrated days for one log and, for outcomes, one event."""
    if log_name == EXPOSURE_LOG:
        return DayStore.of_exposures(spark, root).as_variant(UPGRADED_VARIANT)
    return DayStore.of_outcomes(spark, root, event).as_variant(UPGRADED_VARIANT)


def _read_all_outcomes(spark: SparkSession, root: str) -> DataFrame:
    outcome_dfs = (
        store.read().withColumn("revenue_event", lit(event))
        for event, store in find_outcome_stores(spark, root).items()
    )
    empty_df = create_local_df(spark, [], f"{OUTCOME_SCHEMA}, revenue_event string")
    return reduce(DataFrame.union, outcome_dfs, empty_df)
