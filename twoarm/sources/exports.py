"""CSV exports: reports as metric-by-segment tables, and device ID lists."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from twoarm.frames import create_local_df, named
from twoarm.functions.literals import array_literal, is_in, lookup
from twoarm.operators.cleaning import ARM_NAME
from twoarm.operators.metrics import METRIC_LABELS, METRICS
from twoarm.operators.segments import SEGMENT_KINDS
from twoarm.scratch import materialize, scratch_folder
from twoarm.settings import DayRange
from twoarm.sources.batch_tables import FULL_BATCH, BatchDirectories
from twoarm.sources.day_store import AUDIENCE_FROM_PARTITION, day_partitioned_writer
from twoarm.sources.filesystem import FileSystem, literal_path, encode_name

logger = logging.getLogger(__name__)

CELL_SCHEMA = "position int, metric string, segment string, metric_value double"

_HAS_OWN_COLUMN = "segment_kind <> 'group' OR segment <> 'total'"
_IS_CAMPAIGN_LIKE_GROUP = (
    r"segment_kind = 'group' AND segment RLIKE r'^c_-?\d+( \(group\))*\z'"
)
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_STANDARD_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def report_file_name(customer: str, days: DayRange) -> str:
    """Build a report file name from the customer and the first and last exposure days."""
    return f"{encode_name(customer)}_{days.first}_{days.last}.csv"


def unpivot_metrics(report: DataFrame, keys: Sequence[str] = ("segment",)) -> DataFrame:
    """Unpivot the metric columns into rows of ``position``, ``metric`` and ``metric_value``."""
    stack_args = ", ".join(
        f"{position}, '{metric}', double({metric})"
        for position, metric in enumerate(METRICS, 1)
    )
    return report.selectExpr(
        f"stack({len(METRICS)}, {stack_args}) AS (position, metric, metric_value)",
        *keys,
    )


def sort_for_display(report: DataFrame) -> DataFrame:
    """Sort a report: total, then groups (by ``group_place`` if present, and name), then campaigns."""
    return report.orderBy(expr(_column_order_expr(report)))


def to_report_cells(report: DataFrame) -> DataFrame:
    """Return one row per metric and segment, in display order by metric and then segment."""
    with_sort_key = report.select("*", *named(place=_column_order_expr(report)))
    cells = unpivot_metrics(
        with_sort_key, ["segment_kind", "segment", "place"]
    ).orderBy("position", "place")
    return cells.select("position", "metric", "segment_kind", "segment", "metric_value")


def report_matrix(report: DataFrame, segments: Sequence[str] = ("total",)) -> DataFrame:
    """Pivot a report for display: one row per metric and one column per heading in ``segments``."""
    selected = _build_column_headers(report.selectExpr("*", "0 AS run_id")).filter(
        is_in("heading", segments)
    )
    cells = unpivot_metrics(selected, ["heading"]).selectExpr(
        "struct(position, metric) AS _row", "*"
    )
    matrix = cells.groupBy("_row").pivot("heading", list(segments)).max("metric_value")
    return matrix.orderBy("_row").selectExpr("_row.*", "* EXCEPT (_row)")


def write_report(report: DataFrame, path: str) -> str | None:
    """Write a report to a CSV file and return its ``path``, or None if the report is empty."""
    written = write_reports(report.selectExpr("*", "0 AS run_id"), {0: path})
    return path if written else None


def write_reports(reports: DataFrame, paths: Mapping[int, str]) -> list[str]:
    """Write one CSV report per ``run_id`` and return the paths written.

    Rows are the labelled metrics. Columns are any number of segments, in ``sort_for_display`` order.
    A group named ``total`` is omitted. If the report has campaigns, a group named like a campaign
    gets the header ``<name> (group)``. Empty reports produce no file.

    Cells are sorted and written in parallel, then the part files are streamed into a single file.
    """
    spark = reports.sparkSession
    staging_dir = f"{scratch_folder(spark, 'sheets')}/text"
    _build_csv_cells(reports).write.partitionBy("run_id").text(staging_dir, lineSep=",")
    parts_by_path: dict[str, list[str]] = {}
    staged_parts = FileSystem(spark, staging_dir).find(staging_dir, "run_id=*/part-*")
    for part in sorted(staged_parts, key=lambda name: (len(name), name)):
        run_id = int(part.partition("/")[0].removeprefix("run_id="))
        parts_by_path.setdefault(paths[run_id], []).append(f"{staging_dir}/{part}")
    for path, parts in parts_by_path.items():
        FileSystem(spark, path).join_files(parts, path, last_byte=b"\n")
        logger.info("Wrote the report to %s", path)
    return list(parts_by_path)


def read_report(spark: SparkSession, path: str | None) -> DataFrame:
    """Read an exported report as ``CELL_SCHEMA``. The result is empty if ``path`` is None."""
    if path is None:
        return create_local_df(spark, [], CELL_SCHEMA)
    sort_key = (
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place"
    )
    text = spark.read.text(literal_path(path), lineSep="\n")
    lines = materialize(text.selectExpr("value", sort_key))
    # Names may contain line breaks, so take the metrics from the end and treat the rest as the header.
    metric_lines = broadcast(
        lines.select("place").orderBy(desc("place")).limit(len(METRICS))
    )
    header = r"array_join(sort_array(collect_list(struct(place, value))).value, '\n')"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    headings = (
        lines.join(metric_lines, "place", "left_anti")
        .selectExpr(
            f"regexp_extract_all({header} || ',', r'{_CSV_FIELD_PATTERN}') AS fields"
        )
        .selectExpr("posexplode(fields) AS (column, field)")
        .selectExpr(
            "column", f"""if(startswith(field, '"'), {unquoted}, field) AS segment"""
        )
    )
    metrics_by_label = {label: metric for metric, label in METRIC_LABELS.items()}
    return (
        lines.join(
            metric_lines.selectExpr(
                "*", "row_number() OVER (ORDER BY place) AS position"
            ),
            "place",
        )
        .select(
            "*",
            *named(metric=lookup("substring_index(value, ',', 1)", metrics_by_label)),
        )
        .selectExpr(
            "position", "metric", "posexplode(split(value, ',')) AS (column, cell)"
        )
        .join(headings.filter("column > 0"), "column")
        .selectExpr(
            "position",
            "metric",
            "segment",
            """CASE WHEN cell IN ('true', 'false') THEN double(boolean(cell))
                    WHEN cell <> '' THEN double(cell) END AS metric_value""",
        )
    )


def write_arm_lists(exposures: DataFrame, root: str) -> str:
    """Export the distinct raw IDs per audience, file day and arm, regardless of event type.

    Writes to a new numbered directory under ``root`` and returns its path. Once complete, it
    supersedes all earlier exports, so readers never see a mix of old and new lists.
    Upgraded days have no raw IDs and produce no lists.
    """
    ids = exposures.selectExpr("audience", "file_day", f"{ARM_NAME} AS arm", "user_id")
    return _write_lists(
        ids.sparkSession, day_partitioned_writer(ids.dropna().distinct(), "arm"), root
    )


def read_arm_lists(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest export written by ``write_arm_lists``."""
    lists = _read_lists(
        spark, root, "user_id string, audience string, file_day date, arm string"
    )
    return lists.selectExpr(AUDIENCE_FROM_PARTITION, "file_day", "arm", "user_id")


def write_suppression_lists(suppressed: DataFrame, root: str) -> str:
    """Export one list per audience, superseding earlier exports as ``write_arm_lists`` does."""
    df = suppressed.select("user_id", "control_audiences", "held_out_by", "audience")
    writer = df.hint("rebalance", "audience").write.partitionBy("audience")
    return _write_lists(df.sparkSession, writer, root)


def read_suppression_lists(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest export written by ``write_suppression_lists``."""
    schema = (
        "user_id string, control_audiences bigint, held_out_by string, audience string"
    )
    return _read_lists(spark, root, schema).selectExpr(
        AUDIENCE_FROM_PARTITION,
        "coalesce(user_id, '') AS user_id",
        "control_audiences",
        "coalesce(held_out_by, '') AS held_out_by",
    )


def _write_lists(spark: SparkSession, writer: DataFrameWriter, root: str) -> str:
    exports = BatchDirectories(spark, root)
    csv_writer = writer.options(header=True, **_STANDARD_CSV_OPTIONS, quoteAll=True)
    return exports.save(exports.last_number() + 1, FULL_BATCH, csv_writer, "csv")


def _read_lists(spark: SparkSession, root: str, schema: str) -> DataFrame:
    reader = spark.read.options(
        header=True, multiLine=True, lineSep="\n", **_STANDARD_CSV_OPTIONS
    )
    return reader.csv(literal_path(BatchDirectories(spark, root).latest().path), schema)


def _column_order_expr(report: DataFrame) -> str:
    kind_order = (
        f"array_position({array_literal(SEGMENT_KINDS, 'string')}, segment_kind)"
    )
    group_order = "group_place" if "group_place" in report.columns else "0"
    return f"struct({kind_order}, campaign_id, {group_order}, segment)"


def _build_column_headers(reports: DataFrame) -> DataFrame:
    """Select the segments exported as columns and add ``place``, ``heading`` and ``is_last``."""
    segments = reports.filter(_HAS_OWN_COLUMN).selectExpr(
        "*", f"{_column_order_expr(reports)} AS place"
    )
    # Safe to broadcast: there is one row per run, and the caller already holds a path for each.
    last_columns = broadcast(segments.groupBy("run_id").agg(*named(last="max(place)")))
    is_ambiguous = f"last.campaign_id IS NOT NULL AND {_IS_CAMPAIGN_LIKE_GROUP}"
    heading = f"if({is_ambiguous}, segment || ' (group)', segment)"
    return segments.join(last_columns, "run_id").select(
        "*", *named(heading=heading, is_last="place = last")
    )


def _build_csv_cells(reports: DataFrame) -> DataFrame:
    """Return the ordered cell strings that form each run's CSV when joined with commas.

    The last cell of a line includes the line break and the next line's label.
    """
    quoted = """concat('"', replace(heading, '"', '""'), '"')"""
    heading = rf"""if(heading RLIKE r'[",\r\n]', {quoted}, heading)"""
    header_prefix = "if(segment_kind = 'total', 'metric,', '')"
    cells = ", ".join(
        [f"{header_prefix} || {heading}", *(f"string({metric})" for metric in METRICS)]
    )
    line_suffixes = array_literal(
        (f"\n{label}" for label in METRIC_LABELS.values()), "string"
    )
    return (
        _build_column_headers(reports)
        .selectExpr(
            "run_id", "place", "is_last", f"posexplode(array({cells})) AS (line, cell)"
        )
        .orderBy("run_id", "line", "place")
        .selectExpr(
            "run_id",
            f"concat_ws('', cell, if(is_last, get({line_suffixes}, line), NULL))",
        )
    )
