"""Lift report plans. Conversions are purchases unless a run specifies another event."""

from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from twoarm.analysis.significance import with_both_p_values
from twoarm.frames import collect_small, run_in_parallel, named
from twoarm.jobs.ingestion import LogStore
from twoarm.jobs.reporting import report_from_files, report_from_stored_days
from twoarm.jobs.restatement import compute_restatement
from twoarm.jobs.runs import read_runs, reports_for_runs
from twoarm.operators.cleaning import EXPOSURE_LOG, LOG_NAMES, OUTCOME_LOG, PURCHASE
from twoarm.operators.metrics import HAS_BOTH_ARMS, METRICS, TOTAL_COLUMNS
from twoarm.operators.ordering import Ordered, RunningAggregate
from twoarm.operators.report import build_campaign_report, lift_report
from twoarm.operators.segments import Segments, compute_segment_totals
from twoarm.scratch import materialize, scratch_folder
from twoarm.settings import DayRange, ReportSettings
from twoarm.sources import exports
from twoarm.sources.tables import TableReader

# The tables contain a single customer's logs and do not include the customer name.
CUSTOMER = "advertiser"
ARCHIVE_DAYS = DayRange(date(2020, 9, 3), date(2020, 9, 26))
ARCHIVE_OUTCOME_DAYS = DayRange(date(2020, 9, 3), date(2020, 9, 30))
LARGE_ORDERS = {OUTCOME_LOG: "revenue_eur >= 10000000"}
PAID_IN_CAMPAIGNS = {
    OUTCOME_LOG: "revenue_eur >= 1",
    EXPOSURE_LOG: "campaign_id IS NOT NULL",
}
# Raw-row filters for successive requests against a shared store.
SHARED_STORE_REQUESTS = (LARGE_ORDERS, PAID_IN_CAMPAIGNS, {}, LARGE_ORDERS)

_SEGMENT_COLUMNS = ("segment_kind", "segment", "hypotheses", *METRICS)


def lift_report_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall incremental conversions, revenue, return on ad spend and significance."""
    tables = TableReader(spark, data_dir)
    return lift_report(tables.exposures(), tables.purchases()).selectExpr(*METRICS)


def lift_report_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per campaign group, corrected for multiple comparisons across groups."""
    group_report = _build_group_report(TableReader(spark, data_dir)).filter(
        "segment_kind = 'group'"
    )
    return group_report.selectExpr("segment", "hypotheses", *METRICS)


def lift_report_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per campaign, corrected for multiple comparisons across campaigns."""
    tables = TableReader(spark, data_dir)
    return build_campaign_report(tables.exposures(), tables.purchases())


def lift_report_all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, group and campaign lift, in that order, from one pass over the parsed logs."""
    tables = TableReader(spark, data_dir)
    segments = Segments(tables.read("campaign_groups"), per_campaign=True)
    report = lift_report(tables.exposures(), tables.purchases(), segments)
    return exports.sort_for_display(report).selectExpr(*_SEGMENT_COLUMNS)


def segment_arm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, outcomes and spend per segment, including segments missing an arm."""
    totals = _compute_all_segment_totals(TableReader(spark, data_dir))
    return totals.selectExpr(
        "segment_kind", "segment", *(f"bigint({c}) AS {c}" for c in TOTAL_COLUMNS)
    )


def significance_by_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default and converter-based p-values for each segment.

    The converter-based test ignores repeat purchases.
    """
    totals = _compute_all_segment_totals(TableReader(spark, data_dir)).filter(
        HAS_BOTH_ARMS
    )
    return with_both_p_values(totals).selectExpr(
        "segment_kind", "segment", "default_basis", "p_default", "p_converters"
    )


def lift_reports_for_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build each requested report with its own settings and export it to a file."""
    tables = TableReader(spark, data_dir)
    reports = reports_for_runs(
        read_runs(tables.read("report_runs")),
        tables.exposures(),
        tables.events(),
        work_dir or scratch_folder(spark, "reports"),
        tables.read("campaign_groups"),
    )
    return reports.selectExpr("run_id", *_SEGMENT_COLUMNS)


def lift_report_from_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from the latest raw daily files to an export of all segments."""
    tables = TableReader(spark, data_dir)
    settings = _build_settings_for_all_deliveries(
        tables, groups=tables.read("campaign_groups"), per_campaign=True
    )
    return _build_report_from_deliveries(tables, settings, work_dir)


def lift_reports_shared_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run report requests with different filters sequentially against a shared store.

    Groups are ranked by name in descending order.
    """
    tables = TableReader(spark, data_dir)
    root = work_dir or scratch_folder(spark, "requests")
    campaign_groups = tables.read("campaign_groups")
    group_names = Ordered.by(
        campaign_groups.select("group_name").distinct(), "group_name"
    )
    group_ranks = group_names.with_running(
        group_place=RunningAggregate("sum", "1", "onward")
    ).rows.drop("band")
    groups = materialize(campaign_groups.join(group_ranks, "group_name"))
    settings = _build_settings_for_all_deliveries(tables, groups=groups)
    reports = (
        _build_report_from_deliveries(
            tables, settings, root, f"request-{request_id}", keep=filters
        ).selectExpr("*", f"{request_id} AS request_id")
        for request_id, filters in enumerate(SHARED_STORE_REQUESTS, 1)
    )
    ranked_reports = Segments(groups).with_places(reduce(DataFrame.union, reports))
    position_expr = "int(coalesce(group_place, 0) + 1) AS position"
    return ranked_reports.selectExpr("request_id", position_expr, *_SEGMENT_COLUMNS)


def lift_report_prefiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the total report, dropping unmarked users' purchases with a Bloom filter.

    The filter is applied regardless of input size.
    """
    tables = TableReader(spark, data_dir)
    return lift_report(
        tables.exposures(), tables.purchases(), prefilter=True
    ).selectExpr(*METRICS)


def lift_report_from_buckets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store both parsed logs, bucket them by user to avoid a shuffle, and report all segments."""
    tables = TableReader(spark, data_dir)
    store = LogStore(spark, work_dir or scratch_folder(spark, "store"))
    run_in_parallel(spark, lambda log: store.load(*log), tables.logs().items())
    logs = store.by_user()
    segments = Segments(tables.read("campaign_groups"), per_campaign=True)
    report = lift_report(
        logs.exposures, logs.outcomes, segments, hot=logs.hot, prefilter=False
    )
    return report.selectExpr(*_SEGMENT_COLUMNS)


def lift_report_from_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and export one report from legacy partitions and new raw files.

    Purchases are deduplicated, and refunds are filtered out of the raw files.
    """
    tables = TableReader(spark, data_dir)
    legacy_tables = {log_name: tables.stored(log_name) for log_name in LOG_NAMES}
    sources = chain([tables.read("log_files")], *legacy_tables.values())
    audiences = reduce(
        DataFrame.union, (table.select("audience") for table in sources)
    ).distinct()
    settings = ReportSettings(
        customer=CUSTOMER,
        audiences=sorted(row.audience for row in collect_small(audiences, "audiences")),
        days=ARCHIVE_DAYS,
        outcome_days=ARCHIVE_OUTCOME_DAYS,
        groups=tables.read("campaign_groups"),
        per_campaign=True,
        deduplication="gap",
    )
    refund_filter = {OUTCOME_LOG: "(revenue_eur < 0) IS NOT TRUE"}
    return _build_report_from_deliveries(
        tables, settings, work_dir, keep=refund_filter, old_tables=legacy_tables
    )


def lift_report_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the total report from exposure partitions in both layouts, joining on hashed IDs."""
    tables = TableReader(spark, data_dir)
    report = report_from_stored_days(tables.stored(EXPOSURE_LOG), tables.purchases())
    return report.selectExpr(*METRICS)


def export_report_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the total and group results as a metric-by-segment matrix and return its cells."""
    tables = TableReader(spark, data_dir)
    bounds = (
        tables.read(EXPOSURE_LOG).selectExpr("min(file_day)", "max(file_day)").first()
    )
    file_name = exports.report_file_name(
        CUSTOMER, DayRange.spanning(filter(None, bounds))
    )
    export_dir = work_dir or scratch_folder(spark, "export")
    path = exports.write_report(
        _build_group_report(tables), f"{export_dir}/{file_name}"
    )
    return exports.read_report(spark, path)


def report_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the total and group results to one row per metric and segment, in export order."""
    return exports.to_report_cells(_build_group_report(TableReader(spark, data_dir)))


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each total metric between the first and the latest deliveries."""
    return compute_restatement(TableReader(spark, data_dir).deliveries(), PURCHASE)


def _build_settings_for_all_deliveries(
    tables: TableReader, **options
) -> ReportSettings:
    """Build settings that cover every audience with a delivery and each log's full date range."""
    day_exprs = {name: f"if(log_name = '{name}', file_day, NULL)" for name in LOG_NAMES}
    bounds = {
        log: f"array_compact(array(min({day}), max({day})))"
        for log, day in day_exprs.items()
    }
    bounds_by_audience = (
        tables.read("log_files").groupBy("audience").agg(*named(**bounds))
    )
    audience_rows = collect_small(bounds_by_audience, "audiences")
    days, outcome_days = (
        DayRange.spanning(day for row in audience_rows for day in row[name])
        for name in LOG_NAMES
    )
    audiences = sorted(row.audience for row in audience_rows)
    return ReportSettings(
        CUSTOMER, audiences, days, outcome_days=outcome_days, **options
    )


def _build_report_from_deliveries(
    tables: TableReader,
    settings: ReportSettings,
    work_dir: str | None,
    export: str = "export",
    **options,
) -> DataFrame:
    root = work_dir or scratch_folder(tables.spark, "report")
    locations = tables.deliveries(), f"{root}/store", f"{root}/{export}"
    report = report_from_files(
        tables.spark, settings, *locations, refresh=True, **options
    )
    return report.selectExpr(*_SEGMENT_COLUMNS)


def _build_group_report(tables: TableReader) -> DataFrame:
    segments = Segments(tables.read("campaign_groups"))
    return lift_report(tables.exposures(), tables.purchases(), segments)


def _compute_all_segment_totals(tables: TableReader) -> DataFrame:
    segments = Segments(tables.read("campaign_groups"), per_campaign=True)
    totals = compute_segment_totals(tables.exposures(), tables.purchases(), segments)
    return totals.filter("segment IS NOT NULL")
