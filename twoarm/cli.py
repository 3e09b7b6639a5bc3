"""The command line: a command per job, and ``query`` for the ready-made queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from twoarm import __version__
from twoarm.frames import create_local_df
from twoarm.jobs.cache_import import import_day_caches
from twoarm.jobs.erasure import UnfinishedErasure, erase_devices
from twoarm.jobs.ingestion import LogStore
from twoarm.jobs.reporting import report_from_files
from twoarm.jobs.upgrade import upgrade_store
from twoarm.operators.assignment import assign_arms
from twoarm.operators.cleaning import EXPOSURE_LOG, LOG_NAMES, PURCHASE
from twoarm.operators.dedup import DEDUP_STRATEGIES
from twoarm.operators.metrics import DEFAULT_ALPHA
from twoarm.plans.catalog import QUERIES, needs_work_dir
from twoarm.session import build_session
from twoarm.settings import DayRange, ReportSettings
from twoarm.sources.daily_files import RawLogs
from twoarm.sources.exports import report_matrix

_PREVIEW_ROWS = 40


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command; the arguments default to those of the process."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("twoarm").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except ValueError as problem:
        parser.error(str(problem))
    except UnfinishedErasure as problem:
        parser.exit(1, f"{problem}; delete them and run again\n")


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Measure the lift from raw daily files and export the report."""
    settings = ReportSettings(
        customer=options.customer,
        audiences=options.audiences,
        days=DayRange(*options.days),
        revenue_event=options.revenue_event,
        outcome_days=DayRange(*(options.outcome_days or options.days)),
        groups=dict(options.group),
        per_campaign=options.per_campaign,
        use_converters=options.use_converters,
        deduplication=options.deduplication,
        remove_contaminated=not options.keep_contaminated,
        export_user_ids=options.export_user_ids,
        alpha=options.alpha,
    )
    result = report_from_files(
        spark,
        settings,
        options.files,
        options.store,
        options.export,
        options.refresh,
        keep=dict(options.keep),
        detect_times=options.detect_times,
        by_user=options.by_user,
    )
    _write_or_show(report_matrix(result), output=None)


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse the raw daily files that are not in the store yet."""
    store = _store(spark, options)
    outcome_days = DayRange(*(options.outcome_days or options.days))
    logs = RawLogs(spark, options.files)
    days = DayRange(*options.days)
    store.ingest_days(logs, options.audiences, days, outcome_days, options.refresh)


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a customer's stored logs as two tables of the catalog, for plain SQL."""
    _store(spark, options).publish(options.exposure_table, options.outcome_table)


def assign(spark: SparkSession, options: argparse.Namespace) -> None:
    """Assign device ids to test or control."""
    if options.table:
        devices = spark.read.parquet(options.table)
    else:
        rows = ([id_] for id_ in options.ids)
        devices = create_local_df(spark, rows, f"`{options.id_column}` string")
    assigned = assign_arms(
        devices,
        options.control_share,
        options.reshuffle_date,
        options.salt,
        options.id_column,
    )
    _write_or_show(assigned, options.output)


def upgrade(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite stored tables of earlier layouts into a customer's store."""
    upgrade_store(map(spark.read.parquet, options.tables), options.store, options.log)


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take over caches of per-day Parquet files, in any mix of layouts, into a customer's store."""
    _write_or_show(
        import_day_caches(spark, options.caches, options.store), options.output
    )


def erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase devices from a customer's store; fail and print the folders if any remain to delete."""
    erasure = erase_devices(
        options.store, spark.read.parquet(options.table), options.id_column
    )
    _write_or_show(erasure.days.filter("erased_rows > 0"), options.output)
    print(*erasure.folders_to_clear, sep="\n")
    erasure.confirmed()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    if options.work_dir and not needs_work_dir(options.name):
        raise ValueError(f"{options.name} stores nothing and takes no --work-dir")
    lasting = {"work_dir": options.work_dir} if options.work_dir else {}
    _write_or_show(
        QUERIES[options.name](spark, options.tables, **lasting), options.output
    )


def _store(spark: SparkSession, options: argparse.Namespace) -> LogStore:
    keep = dict(options.keep)
    return LogStore(
        spark, options.store, options.revenue_event, keep, options.detect_times
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)


def _group(text: str) -> tuple[str, list[int]]:
    name, ids = text.rsplit("=", 1)
    return name, [int(campaign) for campaign in ids.split(",") if campaign]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twoarm", description="Measure the lift of ads."
    )
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True)

    def add(command, **extra) -> argparse.ArgumentParser:
        summary = command.__doc__
        own = commands.add_parser(
            command.__name__, help=summary, description=summary, **extra
        )
        own.set_defaults(command=command)
        return own

    _add_report_options(add(report))
    _add_file_options(add(ingest))
    _add_assign_options(add(assign))

    upgrading = add(upgrade)
    upgrading.add_argument(
        "tables", nargs="+", help="Parquet tables, each in one layout"
    )
    upgrading.add_argument(
        "--store", required=True, help="folder of the customer's cleaned days"
    )
    upgrading.add_argument("--log", choices=LOG_NAMES, default=EXPOSURE_LOG)

    publishing = add(publish)
    publishing.add_argument("exposure_table", help="name for the exposure log")
    publishing.add_argument("outcome_table", help="name for the revenue events")
    _add_store_options(publishing)

    adopting = add(adopt)
    adopting.add_argument(
        "caches", nargs="+", help="folders of <audience>/<log>/<day>.parquet"
    )
    adopting.add_argument(
        "--store", required=True, help="folder of the customer's cleaned days"
    )
    adopting.add_argument(
        "--output", help="new Parquet folder; without it, first rows are shown"
    )

    erasing = add(erase)
    erasing.add_argument("table", help="Parquet table of the devices' raw ids")
    erasing.add_argument(
        "--store", required=True, help="folder of the customer's cleaned days"
    )
    erasing.add_argument("--id-column", default="user_id")
    erasing.add_argument(
        "--output", help="new Parquet folder; without it, first rows are shown"
    )

    summaries = (
        f"{name}\n    {inspect.getdoc(plan)}" for name, plan in QUERIES.items()
    )
    querying = add(
        query,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    querying.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    querying.add_argument(
        "--tables", required=True, help="folder of the Parquet tables"
    )
    querying.add_argument(
        "--work-dir", help="keeps what the query stores, to resume from"
    )
    querying.add_argument(
        "--output", help="new Parquet folder; without it, first rows are shown"
    )
    return parser


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    filters = {
        "action": "append",
        "default": [],
        "nargs": 2,
        "metavar": ("LOG", "CONDITION"),
    }
    parser.add_argument(
        "--store", required=True, help="folder for the customer's cleaned days"
    )
    parser.add_argument(
        "--revenue-event", default=PURCHASE, help="the event that converts"
    )
    parser.add_argument("--keep", help="SQL filter on the raw rows of a log", **filters)
    parser.add_argument(
        "--detect-times", action="store_true", help="accept more than ISO 8601"
    )


def _add_file_options(parser: argparse.ArgumentParser) -> None:
    _add_store_options(parser)
    days = {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")}
    parser.add_argument(
        "--files", required=True, help="root of the customer's raw daily files"
    )
    parser.add_argument("--audiences", required=True, nargs="+")
    parser.add_argument(
        "--days", required=True, help="file days of the exposure log", **days
    )
    parser.add_argument(
        "--outcome-days", help="file days of the outcome log, if others", **days
    )
    parser.add_argument(
        "--refresh", action="store_true", help="parse changed files again"
    )


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    _add_file_options(parser)
    parser.add_argument("--customer", required=True, help="names the exported file")
    parser.add_argument(
        "--export", required=True, help="folder for the exported report"
    )
    parser.add_argument(
        "--group", action="append", default=[], type=_group, metavar="NAME=ID,ID"
    )
    parser.add_argument(
        "--per-campaign", action="store_true", help="report every campaign too"
    )
    parser.add_argument(
        "--use-converters", action="store_true", help="always test converters"
    )
    parser.add_argument(
        "--deduplication", choices=DEDUP_STRATEGIES, help="rule for repeated events"
    )
    parser.add_argument(
        "--keep-contaminated", action="store_true", help="keep users in both arms"
    )
    parser.add_argument(
        "--export-user-ids", action="store_true", help="export each arm's ids"
    )
    parser.add_argument(
        "--by-user", action="store_true", help="bucket the store for more reports"
    )
    parser.add_argument(
        "--alpha", type=float, default=DEFAULT_ALPHA, help="significance level"
    )


def _add_assign_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="Parquet table of devices")
    source.add_argument("--ids", nargs="+", help="a few raw advertising ids")
    salt = parser.add_mutually_exclusive_group(required=True)
    salt.add_argument("--reshuffle-date", type=date.fromisoformat)
    salt.add_argument(
        "--salt", type=int, help="for older tests that have no reshuffle date"
    )
    parser.add_argument(
        "--control-share", required=True, type=float, help="between 0 and 1"
    )
    parser.add_argument("--id-column", default="user_id")
    parser.add_argument(
        "--output", help="new Parquet folder; without it, first rows are shown"
    )
