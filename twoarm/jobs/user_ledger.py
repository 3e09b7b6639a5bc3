"""A persistent per-user table, updated incrementally from log rows that may arrive out of order.

    <root>/users      one row per user: first marks, spend and conversions after the first mark
    <root>/outcomes   every outcome seen so far, because a mark may arrive after its conversions
    <root>/files      for weekly merges, the batch that each daily file was assigned to

A first mark can only move earlier, so conversions are only ever added. A batch therefore rewrites
only the users it changes, and rereads past outcomes only for users whose first mark is new or moved.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from twoarm.frames import broadcast_if_small, collect_small, named
from twoarm.functions.literals import literal
from twoarm.functions.times import WEEK, week_start
from twoarm.operators.cleaning import IS_MARK, IS_SPEND
from twoarm.operators.conversions import AFTER_MARK, aggregate_events, conversion_totals
from twoarm.operators.enrolment import (
    EXPOSURE_SUMMARY_AGGS,
    IN_BOTH_ARMS,
    MARK_TS,
    with_enrolment_status,
)
from twoarm.operators.skew import HotKeys
from twoarm.scratch import materialize, scratch_folder
from twoarm.sources.batch_tables import BatchTable, AppendOnlyTable, LookupTable
from twoarm.sources.filesystem import literal_path

_OUTCOME_COLUMNS = ("user_id", "ts", "revenue_micros")
_OUTCOME_SCHEMA = "user_id string, ts bigint, revenue_micros bigint"
_USER_COLUMNS = (
    *EXPOSURE_SUMMARY_AGGS,
    "conversions",
    "revenue_micros",
    "first_conversion_ts",
    "added_in",
    "changed_in",
)
_USER_SCHEMA = ", ".join(
    ["user_id string", *(f"{column} bigint" for column in _USER_COLUMNS)]
)
_FIRST_MARKS = ("first_test_ts", "first_control_ts")
_FILE = ["is_outcome", "audience", "file_day"]
_FILE_SCHEMA = "is_outcome boolean, audience string, file_day date, batch bigint"
_IS_OUTCOME = "event_type IS NULL"
# A week's batch ids start at (days from _DAY_ZERO to its Monday) * _BATCHES_PER_WEEK.
_DAY_ZERO = date.min
_BATCHES_PER_WEEK = 100_000


class UserLedger:
    """The per-user table stored under ``root``. Batches must be merged in ascending id order."""

    def __init__(self, spark: SparkSession, root: str):
        self._users = LookupTable(spark, f"{root}/users", _USER_SCHEMA, ["user_id"])
        self._outcomes = AppendOnlyTable(spark, f"{root}/outcomes", _OUTCOME_SCHEMA)
        self._files = BatchTable(spark, f"{root}/files", _FILE_SCHEMA)

    def last_batch(self) -> int:
        """Return the id of the last fully merged batch, or -1 if there is none."""
        return self._users.last_number()

    def users(self) -> DataFrame:
        """Return all users with a mark or spend, except those marked in both arms.

        ``added_in`` is the batch that enrolled the user. ``changed_in`` is the last batch that
        enrolled them, moved their first mark or added a conversion.
        """
        return with_enrolment_status(self._users.read())

    def users_written_in(self, batch_id: int) -> DataFrame:
        """Return the rows that the last batch upserted into ``users``."""
        return with_enrolment_status(
            self._users.changes(batch_id).filter("NOT deleted")
        )

    def users_replaced_in(self, batch_id: int) -> DataFrame:
        """Return the previous version of each ``users`` row that the last batch updated or deleted."""
        changed_ids = broadcast_if_small(
            self._users.changes(batch_id).select("user_id")
        )
        previous = self._users.records(among=changed_ids, before=batch_id)
        return with_enrolment_status(previous.filter("NOT deleted"))

    def merge(
        self,
        batch_id: int,
        exposures: DataFrame,
        outcomes: DataFrame,
        hot: HotKeys | None = None,
    ) -> None:
        """Merge a batch of cleaned rows. Idempotent: merging the same batch again is a no-op."""
        if batch_id <= self.last_batch():
            return
        new_outcomes = self._outcomes.append(
            batch_id, outcomes.selectExpr(*_OUTCOME_COLUMNS)
        )
        user_events = exposures.filter(f"{IS_MARK} OR {IS_SPEND}").unionByName(
            new_outcomes.selectExpr("user_id"), allowMissingColumns=True
        )
        users, past_outcomes = self._affected_by(batch_id, user_events)
        is_uncounted = f"{AFTER_MARK} AND (is_new OR (ts > old_mark_ts) IS NOT TRUE)"
        deltas = aggregate_events(
            users,
            new_outcomes.selectExpr("*", "true AS is_new").union(
                past_outcomes.selectExpr("*", "false")
            ),
            conversion_totals(is_uncounted, "_gained")
            | {"first_gained_ts": f"min(ts) FILTER (WHERE {is_uncounted})"},
            "user_id",
            hot=hot,
        )
        is_changed = "conversions_gained > 0 OR mark_ts IS DISTINCT FROM old_mark_ts"
        updates = deltas.filter("has_news OR conversions_gained > 0").selectExpr(
            "user_id",
            *EXPOSURE_SUMMARY_AGGS,
            "coalesce(conversions, 0) + conversions_gained AS conversions",
            "coalesce(old_revenue_micros, 0) + revenue_micros_gained AS revenue_micros",
            "least(first_conversion_ts, first_gained_ts) AS first_conversion_ts",
            f"coalesce(added_in, if(mark_ts IS NULL, NULL, {batch_id}L)) AS added_in",
            f"if({is_changed}, {batch_id}L, changed_in) AS changed_in",
        )
        self._users.merge(batch_id, updates, deleted=IN_BOTH_ARMS)

    def schedule(self, files: DataFrame) -> DataFrame:
        """Assign each new daily file to a ``batch`` of its week, and return all unmerged files.

        Assignments are persisted first, so that an interrupted run resumes with the same batches.
        A late file from before the latest known week is merged with that latest week.
        """
        known_files = self._files.read()
        (max_batch_id,) = known_files.selectExpr("coalesce(max(batch), -1)").first()
        week_batch_id = f"datediff({week_start('file_day')}, {literal(_DAY_ZERO)}) * {_BATCHES_PER_WEEK}L"
        new_files = materialize(files.distinct().join(known_files, _FILE, "left_anti"))
        if not new_files.isEmpty():
            assignments = new_files.selectExpr(
                *_FILE, f"greatest({week_batch_id}, {max_batch_id + 1}L) AS batch"
            )
            self._files.append(self._files.last_number() + 1, assignments)
        return self._files.read().filter(f"batch > {self.last_batch()}")

    def _affected_by(
        self, batch_id: int, user_events: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's users with its marks applied, and past outcomes that may newly count.

        Both are filtered by the batch's distinct user ids during the scans, so no other rows are
        shuffled unless the batch has too many users to broadcast.
        """
        aggs = {f"new_{name}": expr for name, expr in EXPOSURE_SUMMARY_AGGS.items()}
        batch_summary = user_events.groupBy("user_id").agg(*named(**aggs))
        if self.last_batch() < 0:
            return _merge_new_marks(
                batch_summary, self._users.records()
            ), self._outcomes.read("false")
        batch_summary = materialize(batch_summary)
        stored_users = self._users.records(
            among=broadcast_if_small(batch_summary.select("user_id"))
        )
        users = materialize(_merge_new_marks(batch_summary, stored_users))
        moved_users = users.filter("mark_ts IS DISTINCT FROM old_mark_ts")
        (min_mark_ts,) = moved_users.selectExpr("min(mark_ts)").first()
        week_filter = (
            "false" if min_mark_ts is None else f"week >= {min_mark_ts // WEEK}"
        )
        moved_ids = broadcast_if_small(moved_users.select("user_id"))
        return users, self._outcomes.read(week_filter, before=batch_id).join(
            moved_ids, "user_id", "left_semi"
        )


def _merge_new_marks(batch_summary: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Merge a batch's marks and spend into the stored rows of its users."""
    first_marks = {name: f"least({name}, new_{name})" for name in _FIRST_MARKS}
    mark_changed = " OR ".join(
        f"{name} IS DISTINCT FROM {expr}" for name, expr in first_marks.items()
    )
    return (
        batch_summary.join(stored_users, "user_id", "left")
        .select(
            "user_id",
            "conversions",
            "first_conversion_ts",
            "added_in",
            "changed_in",
            *named(
                old_revenue_micros="revenue_micros",
                old_mark_ts=MARK_TS,
                has_news=f"{mark_changed} OR new_spend_micros <> 0",
                spend_micros="coalesce(spend_micros, 0) + new_spend_micros",
                **first_marks,
            ),
        )
        .selectExpr("*", f"{MARK_TS} AS mark_ts")
    )


def merge_weeks(
    ledger: UserLedger, exposures: DataFrame, outcomes: DataFrame
) -> list[date]:
    """Merge pending daily files into the ledger week by week, and return those weeks' Mondays.

    Weeks run from Monday to Sunday. Each file is merged only once, so it must be complete, but a
    week may be partial. However many weeks are pending, the log rows are read once, pre-aggregated
    and staged in weekly partitions.
    """
    spark = exposures.sparkSession
    exposures = exposures.filter(f"{IS_MARK} OR {IS_SPEND}").selectExpr(
        "*", "false AS is_outcome"
    )
    outcomes = outcomes.selectExpr("*", "true AS is_outcome")
    pending_files = ledger.schedule(
        exposures.select(*_FILE).union(outcomes.select(*_FILE))
    )
    batch_ids = sorted(
        row.batch
        for row in collect_small(pending_files.select("batch").distinct(), "weeks")
    )
    pending_files = broadcast_if_small(pending_files)
    purchases = outcomes.join(pending_files, _FILE).select("batch", *_OUTCOME_COLUMNS)
    compacted_df = (
        exposures.join(pending_files, _FILE)
        .groupBy("batch", "user_id", "event_type", "is_test")
        .agg(*named(ts="min(ts)", cost_micros="sum(cost_micros)"))
        .unionByName(purchases, allowMissingColumns=True)
    )
    staging_path = f"{scratch_folder(spark, 'weeks')}/rows"
    compacted_df.write.partitionBy("batch").parquet(staging_path)

    staged_df = spark.read.schema(compacted_df.schema).parquet(
        literal_path(staging_path)
    )
    hot_keys = HotKeys.find(staged_df.filter(_IS_OUTCOME), "user_id")
    for batch_id in batch_ids:
        batch_df = staged_df.filter(f"batch = {batch_id}")
        ledger.merge(batch_id, batch_df, batch_df.filter(_IS_OUTCOME), hot_keys)
    return [
        _DAY_ZERO + timedelta(days=batch_id // _BATCHES_PER_WEEK)
        for batch_id in batch_ids
    ]


def weekly_users(ledger: UserLedger) -> DataFrame:
    """Return the enrolled users of a ``merge_weeks`` ledger, with batch ids mapped to weeks."""
    batch_to_monday = (
        f"date_add({literal(_DAY_ZERO)}, int({{}} DIV {_BATCHES_PER_WEEK}))".format
    )
    week_columns = named(
        added_week=batch_to_monday("added_in"),
        changed_week=batch_to_monday("changed_in"),
    )
    return ledger.users().filter("mark_ts IS NOT NULL").select("*", *week_columns)
