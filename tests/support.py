"""Test data builders and assertion helpers."""

import gzip
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from twoarm.frames import create_local_df
from twoarm.operators.cleaning import (
    EXPOSURE_LOG,
    OUTCOME_LOG,
    clean_events,
    clean_exposures,
    clean_outcomes,
)
from twoarm.sources.daily_files import daily_path
from twoarm.sources.tables import SCHEMAS

START = datetime(2019, 1, 1, 10, tzinfo=UTC)
FIRST_DAY = START.date()
HOUR, DAY = 3_600, 86_400
EURO = 1_000_000


def make_device_id(user):
    """Build a valid-length synthetic advertising ID from an int; return other values unchanged."""
    return f"00000000-0000-4000-8000-{user:012d}" if isinstance(user, int) else user


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def to_epoch_seconds(seconds):
    return math.floor(at(seconds).timestamp())


def day(offset) -> date:
    return FIRST_DAY + timedelta(days=offset)


def mark(user, arm, seconds=0, campaign=1, audience="a", file_day=0):
    return (
        at(seconds),
        make_device_id(user),
        arm,
        campaign,
        None,
        "mark",
        audience,
        day(file_day),
    )


def touch(user, arm, seconds, cost, campaign=1, audience="a", file_day=0):
    event_type = "buying_conversion"
    return (
        at(seconds),
        make_device_id(user),
        arm,
        campaign,
        cost,
        event_type,
        audience,
        day(file_day),
    )


def make_event(
    user, seconds, revenue=EURO, name="purchase", flag=None, audience="a", file_day=0
):
    return (
        at(seconds),
        make_device_id(user),
        name,
        revenue,
        flag,
        None,
        audience,
        day(file_day),
    )


def make_raw_exposures(spark, rows):
    return create_local_df(spark, rows, SCHEMAS[EXPOSURE_LOG])


def make_raw_events(spark, rows):
    return create_local_df(spark, rows, SCHEMAS[OUTCOME_LOG])


def make_exposures(spark, rows):
    return clean_exposures(make_raw_exposures(spark, rows))


def make_events(spark, rows):
    return clean_events(make_raw_events(spark, rows))


def make_purchases(spark, rows):
    return clean_outcomes(make_raw_events(spark, rows), "purchase")


def write_daily_file(root, audience, log_name, file_day, lines) -> Path:
    path = Path(root, daily_path(audience, log_name, day(file_day)))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return path


def snapshot_mtimes(directory):
    """Map every file under a directory to its mtime, so tests can assert that nothing changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def rows_of(frame, *columns):
    """Collect a DataFrame as a sorted list of tuples."""
    selected_df = frame.selectExpr(*columns) if columns else frame
    return _sort_rows(map(tuple, selected_df.collect()))


def get_physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def collect_by_key(frame, key):
    return {row[key]: row for row in frame.collect()}


def run_sql(data_dir, sql) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def _sort_rows(rows):
    def sort_key(value):
        return (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
