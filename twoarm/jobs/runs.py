"""Build multiple reports, each with its own settings, in a single pass over the logs."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession

from twoarm.frames import broadcast_if_small, collect_small, create_local_df
from twoarm.functions.literals import Value, is_in, literal, lookup
from twoarm.operators.cleaning import filter_by_source_files
from twoarm.operators.dedup import DEDUP_STRATEGIES
from twoarm.operators.enrolment import compact_exposures
from twoarm.operators.prefilter import bloom_filter_outcomes
from twoarm.operators.report import lift_report
from twoarm.operators.segments import GROUP_SCHEMA, Segments, group_entries
from twoarm.operators.skew import HotKeys
from twoarm.scratch import materialize
from twoarm.settings import DayRange, ReportSettings
from twoarm.sources.exports import report_file_name, write_arm_lists, write_reports

logger = logging.getLogger(__name__)

Runs = Mapping[int, ReportSettings]

_OUTCOME_COLUMNS = ("user_key", "ts", "revenue_micros", "upstream_deduped")


def read_runs(requests: DataFrame) -> Runs:
    """Parse a table of report requests into settings keyed by run id. Groups have names only.

    Null flags default to false, and a null outcome date bound defaults to the exposure bound.
    """
    return {
        run.run_id: _to_report_settings(run)
        for run in collect_small(requests, "report runs")
    }


def reports_for_runs(
    runs: Runs,
    exposures: DataFrame,
    events: DataFrame,
    export_folder: str,
    campaign_groups: DataFrame | None = None,
) -> DataFrame:
    """Compute each run's report independently and return all reports with their ``run_id``.

    Campaigns in ``campaign_groups`` are added to each run's groups of the same name. Files are
    written to ``<export_folder>/run-<id>/``. A run that produces no report is logged and skipped.
    """

    def setting_expr(get_setting: Callable[[ReportSettings], Value]) -> str:
        return lookup(
            "run_id", {run_id: get_setting(run) for run_id, run in runs.items()}
        )

    outcomes = events.filter(
        is_in("partner_event", {run.revenue_event for run in runs.values()})
    )
    outcomes = bloom_filter_outcomes(outcomes, exposures)
    selections = _FileSelections(
        exposures.sparkSession, runs, lambda run: run.outcome_days
    )
    revenue = materialize(
        selections.label(outcomes).select(
            "selection", "partner_event", *_OUTCOME_COLUMNS
        )
    )
    is_revenue_event = f"partner_event = {setting_expr(lambda run: run.revenue_event)}"
    groups = _build_group_entries(exposures.sparkSession, runs, campaign_groups)
    segments = Segments(groups, setting_expr(lambda run: run.per_campaign))
    reports = lift_report(
        aggregate_run_exposures(exposures, runs),
        _deduplicate_outcomes(
            selections.copy_to_runs(revenue).filter(is_revenue_event), runs
        ),
        segments,
        use_converters=setting_expr(lambda run: run.use_converters),
        remove_contaminated=setting_expr(lambda run: run.remove_contaminated),
        alpha=setting_expr(lambda run: run.alpha),
        scope=["run_id"],
        hot=HotKeys.find(revenue, "user_key"),
        prefilter=False,
        unmeasured_root=f"{export_folder}/unmeasured_segments",
    )
    reports = materialize(segments.with_places(reports, ["run_id"]))
    _export_reports(runs, reports, exposures, export_folder)
    return reports.drop("group_place")


def aggregate_run_exposures(exposures: DataFrame, runs: Runs) -> DataFrame:
    """Aggregate first marks and spend per user and campaign, then fan the result out to runs."""
    selections = _FileSelections(exposures.sparkSession, runs, lambda run: run.days)
    return selections.copy_to_runs(
        compact_exposures(selections.label(exposures), "selection", "user_key")
    )


class _FileSelections:
    """Groups daily files into numbered selections, one per distinct set of requesting runs."""

    def __init__(
        self,
        spark: SparkSession,
        runs: Runs,
        get_days: Callable[[ReportSettings], DayRange],
    ):
        spans_by_audience = defaultdict(dict)
        for run_id, run in runs.items():
            days = get_days(run)
            for audience in run.audiences:
                spans_by_audience[audience][run_id] = range(
                    days.first.toordinal(), days.last.toordinal() + 1
                )
        self._spark = spark
        self._numbers = {}
        self._stretches = []
        for audience, spans in spans_by_audience.items():
            bounds = sorted(
                {bound for span in spans.values() for bound in (span.start, span.stop)}
            )
            for start, stop in pairwise(bounds):
                if run_ids := tuple(
                    run_id for run_id, span in spans.items() if start in span
                ):
                    selection_id = self._numbers.setdefault(run_ids, len(self._numbers))
                    days = map(date.fromordinal, (start, stop - 1))
                    self._stretches.append((selection_id, audience, *days))

    def label(self, log_df: DataFrame) -> DataFrame:
        """Return each row that any run requests exactly once, tagged with its ``selection``."""
        schema = "selection int, audience string, first_day date, last_day date"
        # Prefilter for all runs: plain predicates are pushed down to the scan, join conditions are not.
        days = DayRange.spanning(
            day for interval in self._stretches for day in interval[2:]
        )
        return (
            filter_by_source_files(
                log_df, {interval[1] for interval in self._stretches}
            )
            .filter(f"file_day BETWEEN {literal(days.first)} AND {literal(days.last)}")
            .join(
                broadcast_if_small(
                    create_local_df(self._spark, self._stretches, schema)
                ),
                "audience",
            )
            .filter("file_day BETWEEN first_day AND last_day")
        )

    def copy_to_runs(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every ``run_id`` that requests its selection."""
        pairs = [
            (selection_id, id_)
            for run_ids, selection_id in self._numbers.items()
            for id_ in run_ids
        ]
        selection_runs = create_local_df(
            self._spark, pairs, "selection int, run_id bigint"
        )
        return df.join(broadcast_if_small(selection_runs), "selection")


def _to_report_settings(run: Row) -> ReportSettings:
    return ReportSettings(
        customer=run.customer_name,
        audiences=[audience for audience in run.audiences if audience is not None],
        days=DayRange(run.first_date, run.last_date),
        revenue_event=run.revenue_event,
        outcome_days=DayRange(
            run.outcome_first_date or run.first_date,
            run.outcome_last_date or run.last_date,
        ),
        groups={name: [] for name in run.group_names or [] if name is not None},
        per_campaign=bool(run.per_campaign_results),
        use_converters=bool(run.use_converters_for_significance),
        deduplication="gap" if run.use_deduplication else None,
    )


def _build_group_entries(
    spark: SparkSession, runs: Runs, campaign_groups: DataFrame | None
) -> DataFrame:
    """Return the group entries of all runs, with their ``run_id``."""
    entries, group_dfs = [], []
    for run_id, run in runs.items():
        if isinstance(run.groups, DataFrame):
            group_dfs.append(
                run.groups.drop("run_id").selectExpr("*", f"{literal(run_id)} run_id")
            )
        else:
            entries += [(run_id, *entry) for entry in group_entries(run.groups)]
    entries_df = create_local_df(spark, entries, f"run_id bigint, {GROUP_SCHEMA}")
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    run_groups = reduce(union_by_name, group_dfs, entries_df).select(entries_df.columns)
    if campaign_groups is None:
        return run_groups
    group_names = run_groups.drop("campaign_id")
    return materialize(
        run_groups.unionByName(group_names.join(campaign_groups, "group_name"))
    )


def _deduplicate_outcomes(outcomes: DataFrame, runs: Runs) -> DataFrame:
    """Deduplicate each run's outcomes with its configured strategy, if any."""

    def get_run_ids(strategy: str | None) -> list[int]:
        return [run_id for run_id, run in runs.items() if run.deduplication == strategy]

    keys = ("run_id", "user_key")
    result = outcomes.filter(is_in("run_id", get_run_ids(None))).select(
        "run_id", *_OUTCOME_COLUMNS
    )
    for strategy, deduplicate in DEDUP_STRATEGIES.items():
        if run_ids := get_run_ids(strategy):
            result = result.union(
                deduplicate(outcomes.filter(is_in("run_id", run_ids)), keys)
            )
    return result


def _export_reports(
    runs: Runs, reports: DataFrame, exposures: DataFrame, export_folder: str
) -> None:
    paths = {
        run_id: f"{export_folder}/run-{run_id}/{report_file_name(run.customer, run.days)}"
        for run_id, run in runs.items()
    }
    written_paths = set(write_reports(reports, paths))
    for run_id, run in runs.items():
        if paths[run_id] not in written_paths:
            logger.warning(
                "Run %d has no report: it lacks test or control users", run_id
            )
        if run.export_user_ids:
            run_exposures = filter_by_source_files(exposures, run.audiences, run.days)
            write_arm_lists(run_exposures, f"{export_folder}/run-{run_id}/user_ids")
