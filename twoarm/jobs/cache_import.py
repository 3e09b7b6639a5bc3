"""Import caches of daily Parquet files so that reports can use those days without the raw files."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from twoarm.frames import (
    iter_sorted_rows,
    run_in_parallel,
    collect_in_batches,
    create_local_df,
    named,
)
from twoarm.functions.literals import literal
from twoarm.jobs.upgrade import union_layouts, get_upgraded_day_store
from twoarm.operators.cleaning import EXPOSURE_LOG, MONEY_COLUMNS, OUTCOME_LOG
from twoarm.scratch import materialize
from twoarm.sources.catalog_tables import refresh_tables
from twoarm.sources.daily_files import DAY_KEYS, COLUMN_PARSERS
from twoarm.sources.day_cache import (
    find_cached_days,
    read_grouped_by_schema,
    with_schema_fingerprints,
)
from twoarm.sources.day_store import DayStore

IMPORT_SUMMARY_SCHEMA = """log_name string, audience string, file_day date, revenue_event string,
    files bigint, outdated_files bigint, stored_rows bigint, users bigint, least_user_key bigint,
    first_ts bigint, last_ts bigint, true_rows bigint, micros bigint"""

_FLAG_COLUMNS = {EXPOSURE_LOG: "is_test", OUTCOME_LOG: "upstream_deduped"}
_BATCH_SCHEMA = (
    "uri string, audience string, file_day date, is_due boolean, is_outdated boolean"
)


def import_day_caches(
    spark: SparkSession, cache_dirs: Iterable[str], root: str
) -> DataFrame:
    """Migrate all days in the cache directories to a customer's store and summarize each day.

    Rows are never dropped or deduplicated, and files for the same day from different caches are
    unioned. Days that were already migrated are skipped, so the import is idempotent and can be
    rerun to resume after an interruption. The caches are not modified.

    Returns a DataFrame with ``IMPORT_SUMMARY_SCHEMA``. ``outdated_files`` counts files with string
    timestamps or an unknown column. The columns after it are computed from the store. ``true_rows``
    counts exposures in the test arm or outcomes flagged as ``upstream_deduped``.
    """
    files = with_schema_fingerprints(find_cached_days(spark, cache_dirs))

    def import_log(store_key: Row) -> DataFrame:
        log_name, event = store_key
        store = get_upgraded_day_store(spark, root, log_name, event)
        log_files = files.filter(
            f"log_name = '{log_name}' AND revenue_event <=> {literal(event)}"
        )
        batches = collect_in_batches(
            log_files.join(store.days(), DAY_KEYS, "left"), DAY_KEYS[::-1]
        )
        file_counts = reduce(
            DataFrame.union,
            (_import_batch(batch, log_name, store) for batch in batches),
        )
        refresh_tables(store)
        return _summarize_import(file_counts, log_name, event, store)

    store_keys = iter_sorted_rows(files.select("log_name", "revenue_event").distinct())
    summaries = run_in_parallel(spark, import_log, store_keys)
    return reduce(
        DataFrame.unionByName,
        summaries,
        create_local_df(spark, [], IMPORT_SUMMARY_SCHEMA),
    )


def _import_batch(batch: Sequence[Row], log_name: str, store: DayStore) -> DataFrame:
    """Write the batch's days that have no ``load`` yet and return file counts for all its days."""
    schema_groups = read_grouped_by_schema(
        store.spark, {file.uri: file.layout for file in batch}
    )
    outdated_uris = {
        uri for uris, df in schema_groups if _is_outdated(df, log_name) for uri in uris
    }
    file_rows = (
        (
            file.uri,
            file.audience,
            file.file_day,
            file.load is None,
            file.uri in outdated_uris,
        )
        for file in batch
    )
    files = create_local_df(store.spark, file_rows, _BATCH_SCHEMA)
    if not all(file.load for file in batch):
        pending_files = files.filter("is_due").select("uri", *DAY_KEYS)
        # Empty days may be cached without columns. A batch's file list is small enough to broadcast.
        cached_dfs = (
            df.selectExpr(
                *_get_known_columns(df, log_name), "_metadata.file_path AS uri"
            )
            for _, df in schema_groups
            if df.columns
        )
        pending_dfs = [df.join(broadcast(pending_files), "uri") for df in cached_dfs]
        rows = (
            union_layouts(pending_dfs, log_name) if pending_dfs else store.read([], [])
        )
        store.write(
            rows.drop("revenue_event"),
            pending_files.select(*DAY_KEYS).distinct(),
            regroup=False,
        )
    count_aggs = named(files="count(*)", outdated_files="count_if(is_outdated)")
    return materialize(files.groupBy(*DAY_KEYS).agg(*count_aggs))


def _get_known_columns(df: DataFrame, log_name: str) -> list[str]:
    return [column for column in df.columns if column in COLUMN_PARSERS[log_name]]


def _is_outdated(df: DataFrame, log_name: str) -> bool:
    return ("ts", "string") in df.dtypes or _get_known_columns(
        df, log_name
    ) != df.columns


def _summarize_import(
    file_counts: DataFrame, log_name: str, event: str | None, store: DayStore
) -> DataFrame:
    total_exprs = {
        "stored_rows": "count(*)",
        "users": "count(DISTINCT user_key)",
        "true_rows": f"count_if({_FLAG_COLUMNS[log_name]})",
        "micros": f"sum({MONEY_COLUMNS[log_name]})",
    }
    min_max_aggs = named(
        least_user_key="min(user_key)", first_ts="min(ts)", last_ts="max(ts)"
    )
    day_stats = (
        store.read().groupBy(*DAY_KEYS).agg(*named(**total_exprs), *min_max_aggs)
    )
    key_columns = named(
        log_name=literal(log_name), revenue_event=f"string({literal(event)})"
    )
    return (
        file_counts.join(day_stats, DAY_KEYS, "left")
        .fillna(0, list(total_exprs))
        .select("*", *key_columns)
    )
