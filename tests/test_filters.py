"""User-defined filters share a store, but each reuses only the days ingested with that filter."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, udf

import twoarm
from tests.support import (
    day,
    make_device_id,
    make_raw_events,
    rows_of,
    write_daily_file,
)
from twoarm.jobs.ingestion import LogStore
from twoarm.operators.cleaning import OUTCOME_LOG
from twoarm.operators.filters import NamedFilter, get_filter_fingerprint
from twoarm.sources.daily_files import RawLogs

FRESH_SESSION_SCRIPT = """
import sys, twoarm
keep = {"attributions": lambda raw: raw.where(raw.revenue_eur >= 5)}
store = twoarm.LogStore(twoarm.build_session("local[1]"), sys.argv[1], keep=keep)
print(len(store.outcomes.loads()))"""


def min_revenue_filter(min_micros):
    return lambda df: df.filter(df.revenue_eur >= min_micros)


def test_fingerprint_depends_on_filter_semantics(spark):
    def fingerprint(row_filter):
        return get_filter_fingerprint(row_filter, make_raw_events(spark, []))

    assert (
        fingerprint(min_revenue_filter(5))
        == fingerprint("revenue_eur>=5")
        == fingerprint(expr("revenue_eur>=5"))
    )
    distinct_filters = [
        min_revenue_filter(5),
        min_revenue_filter(6),
        "revenue_eur > 5",
        "user_id = 'a#1'",
        "user_id = 'a#2'",
        "partner_event = 'a#1'",
        col("revenue_eur").isin([*range(500), 600]),
        col("revenue_eur").isin([*range(500), 601]),
    ]
    assert len({*map(fingerprint, distinct_filters)} - {None}) == len(distinct_filters)


@pytest.mark.parametrize(
    "keep",
    [
        "rand(1) < 0.5",
        "ts < now()",
        "file_day < current_date()",
        "revenue_eur IN (SELECT id FROM range(3))",
        lambda df: df.join(df.sparkSession.range(3).toDF("revenue_eur"), "revenue_eur"),
        lambda df: df.filter(udf(bool, "boolean")("revenue_eur")),
        lambda df: df.mapInArrow(lambda batches: batches, df.schema),
    ],
)
def test_potentially_nondeterministic_filter_has_no_fingerprint_unless_named(
    spark, keep
):
    assert get_filter_fingerprint(keep, make_raw_events(spark, [])) is None
    assert (
        get_filter_fingerprint(NamedFilter("fixed", keep), make_raw_events(spark, []))
        is not None
    )


def test_reuses_ingested_days_only_for_same_filter_across_sessions(spark, tmp_path):
    lines = [
        f"2019-01-01T10:00,{make_device_id(1)},purchase,{micros}"
        for micros in (1, 5, 9)
    ]
    header = "ts,user_id,partner_event,revenue_eur"
    write_daily_file(tmp_path, "a", OUTCOME_LOG, 0, [header, *lines])
    store_path = str(tmp_path / "store")

    def ingest_and_read(row_filter):
        store = LogStore(spark, store_path, keep={OUTCOME_LOG: row_filter})
        ingested_df = store.ingest_days(
            RawLogs(spark, str(tmp_path)), ["a"], [], [day(0)]
        )
        return ingested_df.count(), [
            micros for (micros,) in rows_of(store.outcomes.read(), "revenue_micros")
        ]

    assert ingest_and_read(min_revenue_filter(5)) == (1, [5, 9])
    assert ingest_and_read(None) == (1, [1, 5, 9])
    assert ingest_and_read(min_revenue_filter(5)) == (0, [5, 9])
    assert [ingest_and_read("ts < now() AND revenue_eur = 9") for _ in range(2)] == [
        (1, [9])
    ] * 2

    command = [sys.executable, "-c", FRESH_SESSION_SCRIPT, store_path]
    stdout = subprocess.check_output(
        command, cwd=Path(twoarm.__file__).parents[1], timeout=300
    )
    assert stdout.split()[-1] == b"1"
