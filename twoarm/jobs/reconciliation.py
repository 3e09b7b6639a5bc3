"""Detect stored outcome days that no longer match the source log, as reports do not revalidate them."""

from pyspark.sql import DataFrame

from twoarm.frames import broadcast_if_small, named, sum_columns
from twoarm.operators.cleaning import clean_events
from twoarm.operators.skew import repeat_rows
from twoarm.scratch import materialize
from twoarm.sources.batch_tables import publish

_FILE_KEYS = ["audience", "file_day"]
_DAY_KEYS = [*_FILE_KEYS, "revenue_event"]
_ROW_KEYS = ["ts", "user_key", "revenue_micros", "upstream_deduped"]


def reconcile_outcomes(
    stored_df: DataFrame, outcome_log: DataFrame, root: str
) -> DataFrame:
    """Compare each stored day and ``revenue_event`` with the raw outcome log, row by row.

    Rows match on timestamp (in seconds), user, amount and ``upstream_deduped``. Stored rows with a
    null timestamp or user are ignored. A day is ``current`` if all rows match, ``stale`` if they do
    not, and ``no_source`` if the log has no rows from its file. ``missing_rows`` counts rows only
    in the log, ``surplus_rows`` counts rows only in the store, and ``gap_micros`` is log revenue
    minus stored revenue.

    Unmatched rows from stale days are published under ``root`` with their ``side``. Identical rows
    are counted instead of joined, so any number of duplicates shuffles as one row per task.
    """
    stored_days = materialize(stored_df.select(*_DAY_KEYS).distinct())
    events_df = clean_events(outcome_log).withColumnRenamed(
        "partner_event", "revenue_event"
    )
    source_df = events_df.join(broadcast_if_small(stored_days), _DAY_KEYS, "left_semi")
    is_usable = "int(ts IS NOT NULL AND user_key IS NOT NULL)"
    row_counts = materialize(
        stored_df.selectExpr(
            *_DAY_KEYS, *_ROW_KEYS, f"{is_usable} AS stored_rows", "0 AS source_rows"
        )
        .union(source_df.selectExpr(*_DAY_KEYS, *_ROW_KEYS, "0", "1"))
        .groupBy(*_DAY_KEYS, *_ROW_KEYS)
        .agg(*sum_columns("stored_rows", "source_rows"))
    ).selectExpr("*", "source_rows - stored_rows AS lacking")

    diff_aggs = named(
        missing_rows="sum(greatest(lacking, 0))",
        surplus_rows="sum(greatest(-lacking, 0))",
        gap_micros="coalesce(sum(lacking * revenue_micros), 0)",
    )
    day_totals = row_counts.groupBy(*_DAY_KEYS).agg(
        *sum_columns("stored_rows", "source_rows"), *diff_aggs
    )
    source_files = (
        outcome_log.select(*_FILE_KEYS).distinct().selectExpr("*", "true AS has_source")
    )
    status_expr = """CASE WHEN has_source IS NULL THEN 'no_source'
                     WHEN missing_rows + surplus_rows = 0 THEN 'current' ELSE 'stale' END"""
    metric_columns = day_totals.columns[len(_DAY_KEYS) :]
    summary_df = materialize(
        day_totals.join(source_files, _FILE_KEYS, "left").selectExpr(
            *_DAY_KEYS, f"{status_expr} AS status", *metric_columns
        )
    )

    stale_days = broadcast_if_small(
        summary_df.filter("status = 'stale'").select(*_DAY_KEYS)
    )
    diff_columns = named(
        side="if(lacking > 0, 'source', 'stored')", copies="abs(lacking)"
    )
    unmatched_df = (
        row_counts.filter("lacking <> 0")
        .join(stale_days, _DAY_KEYS)
        .select(*_DAY_KEYS, *_ROW_KEYS, *diff_columns)
    )
    publish(repeat_rows(unmatched_df, "copies"), root)
    return summary_df
