"""Measure advertising incrementality from two-arm (test and control) holdout tests on Spark."""

from twoarm.jobs.cache_import import import_day_caches
from twoarm.jobs.ingestion import LogStore
from twoarm.jobs.reporting import report_from_files, report_from_logs
from twoarm.jobs.runs import reports_for_runs
from twoarm.operators.assignment import assign_arms
from twoarm.operators.cleaning import clean_events, clean_exposures, clean_outcomes
from twoarm.operators.dedup import GapRule, collapse_repeats, drop_close_repeats
from twoarm.operators.enrolment import drop_contaminated
from twoarm.operators.filters import NamedFilter
from twoarm.operators.report import lift_report
from twoarm.operators.segments import Segments
from twoarm.session import build_session
from twoarm.settings import DayRange, ReportSettings
from twoarm.sources.daily_files import RawLogs
from twoarm.sources.exports import report_matrix, write_report

__version__ = "0.2.0"

__all__ = [
    "DayRange",
    "GapRule",
    "LogStore",
    "NamedFilter",
    "RawLogs",
    "ReportSettings",
    "Segments",
    "assign_arms",
    "build_session",
    "clean_events",
    "clean_exposures",
    "clean_outcomes",
    "collapse_repeats",
    "drop_close_repeats",
    "drop_contaminated",
    "import_day_caches",
    "lift_report",
    "report_from_files",
    "report_from_logs",
    "report_matrix",
    "reports_for_runs",
    "write_report",
]
