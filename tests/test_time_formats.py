from datetime import UTC, datetime

from tests.support import day, make_device_id, rows_of, write_daily_file
from twoarm.frames import create_local_df
from twoarm.functions.parsing import TIME_FORMATS, parse_time_as
from twoarm.jobs.ingestion import LogStore
from twoarm.operators.cleaning import OUTCOME_LOG
from twoarm.sources.daily_files import RawLogs


def seconds(iso):
    return int(datetime.fromisoformat(iso).replace(tzinfo=UTC).timestamp())


def test_each_format_parses_only_matching_timestamps_as_utc(strained_spark):
    expected = {
        "2020-09-01T15:06:00": {"iso": "2020-09-01 15:06"},
        "2020/09/01 00:06:00": {"year_first": "2020-09-01 00:06"},
        "1000.3.1 7:06": {"year_first": "1000-03-01 07:06"},
        "09/01/2020 15:06:07.9": {
            "month_first": "2020-09-01 15:06:07",
            "day_first": "2020-01-09 15:06:07",
        },
        "9/27/2020 2:50 AM": {"month_first": "2020-09-27 02:50"},
        "29.02.2020 23:59:59": {"day_first": "2020-02-29 23:59:59"},
        "Sep 1, 2020 3:06:00 PM": {"month_name": "2020-09-01 15:06"},
        "Dec 31, 9999 12:00:01 AM": {"month_name": "9999-12-31 00:00:01"},
        "January 5, 2021, 12:30 PM": {"month_name": "2021-01-05 12:30"},
    }
    # Deliberately malformed timestamps that no format should parse.
    malformed = [
        "29/02/2021 10:00",
        "2020/09/01 24:00",
        "2020/09/01 13:00 PM",
        "Foo 1, 2020 1:00",
    ]
    expected |= dict.fromkeys(
        [*malformed, "2020/09/01", " 2020/09/01 10:00", "", None], {}
    )
    input_df = create_local_df(
        strained_spark, ([text] for text in expected), "ts string"
    )
    parse_exprs = (
        f"unix_seconds({parse_time_as('ts', name)})" for name in TIME_FORMATS
    )
    for text, *timestamps in rows_of(input_df, "ts", *parse_exprs):
        actual = {
            name: ts for name, ts in zip(TIME_FORMATS, timestamps) if ts is not None
        }
        assert actual == {name: seconds(iso) for name, iso in expected[text].items()}


def test_detects_format_that_parses_most_timestamps_per_file(spark, tmp_path, caplog):
    files = [
        [
            ("2020/09/01 00:06:00", 1),
            ("2020/09/02 00:06:00", 1),
            ("2020-09-03T10:00", 1),
        ],
        [
            ("01/09/2020 10:00:00", 1),
            ("13/09/2020 10:00:00", "invalid, but it decides"),
        ],
        [("01/09/2020 10:00:00", 1)],
        [("", 1), ("soon", 1)],
        [],
    ]
    for file_day, rows in enumerate(files):
        lines = [f'{ts},"{make_device_id(user)}",purchase' for ts, user in rows]
        write_daily_file(
            tmp_path, "a", OUTCOME_LOG, file_day, ["ts,user_id,partner_event", *lines]
        )
    logs = RawLogs(spark, str(tmp_path))
    root = str(tmp_path / "store")
    strict_store = LogStore(spark, root)
    autodetect_store = LogStore(spark, root, detect_times=True)
    for store in (strict_store, autodetect_store):
        store.ingest(logs, logs.find(OUTCOME_LOG))

    columns = (
        "file_day",
        "time_format",
        "ambiguous",
        "stored_rows",
        "rejected_rows",
        "first_ts",
    )
    assert rows_of(autodetect_store.time_formats(OUTCOME_LOG), *columns) == [
        (day(0), "year_first", False, 2, 1, seconds("2020-09-01 00:06")),
        (day(1), "day_first", False, 1, 1, seconds("2020-09-01 10:00")),
        (day(2), "month_first", True, 1, 0, seconds("2020-01-09 10:00")),
        (day(3), None, False, 0, 2, None),
        (day(4), None, False, 0, 0, None),
    ]
    warnings = [message for message in caplog.messages if "Ambiguous" in message]
    assert warnings == [
        "Ambiguous dates, read as month first: audience 'a' on 2019-01-03"
    ]
    assert rows_of(strict_store.outcomes.read(), "ts") == [
        (seconds("2020-09-03 10:00"),)
    ]
