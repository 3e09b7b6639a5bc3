"""Detect the timestamp format of each daily file, for sources that do not use ISO 8601."""

import logging

from pyspark.sql import DataFrame

from twoarm.frames import iter_sorted_rows, named
from twoarm.functions.parsing import TIME_FORMATS, parse_time_as
from twoarm.scratch import materialize

logger = logging.getLogger(__name__)

_DAY_KEYS = ("audience", "file_day")


def detect_time_formats(records: DataFrame) -> DataFrame:
    """Return the ``time_format`` that parses the most ``ts`` values per audience and file day.

    All ``records`` are counted, even if otherwise invalid. The format is null if no value parses,
    and ties are broken by ``TIME_FORMATS`` order. A file is ``ambiguous`` if month-first and
    day-first tie for the highest count. It then defaults to month-first and a warning is logged.
    """
    parsed_counts = {
        name: f"count({parse_time_as('ts', name)})" for name in TIME_FORMATS
    }
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in TIME_FORMATS)
    formats = materialize(
        records.groupBy(*_DAY_KEYS)
        .agg(*named(records="count(*)", **parsed_counts))
        .selectExpr("*", f"nullif(greatest({', '.join(TIME_FORMATS)}), 0) AS most")
        .selectExpr("*", "month_first <=> most AND day_first <=> most AS ambiguous")
        .selectExpr(
            *_DAY_KEYS,
            f"if(ambiguous, 'month_first', CASE most {when_clauses} END) AS time_format",
            "ambiguous",
            "records",
        )
    )
    for audience, day in iter_sorted_rows(
        formats.filter("ambiguous").select(*_DAY_KEYS)
    ):
        logger.warning(
            "Ambiguous dates, read as month first: audience %r on %s", audience, day
        )
    return formats


def parse_detected_time(text: str) -> str:
    """Return a SQL expression that parses ``text`` using the row's ``time_format``."""
    when_clauses = (
        f"WHEN '{name}' THEN {parse_time_as(text, name)}" for name in TIME_FORMATS
    )
    return f"CASE time_format {' '.join(when_clauses)} END"
