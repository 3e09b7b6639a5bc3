import gzip
import random
import re

import pytest

from tests.support import (
    assert_same_rows,
    at,
    day,
    make_device_id,
    to_epoch_seconds,
    get_physical_plan,
    rows_of,
    write_daily_file,
)
from twoarm.frames import create_local_df
from twoarm.operators.cleaning import EXPOSURE_LOG, OUTCOME_LOG
from twoarm.settings import DayRange
from twoarm.sources.daily_files import IS_DATA_ROW, COLUMN_PARSERS, RawLogs
from twoarm.sources.deliveries import DeliveryArchive
from twoarm.sources.tables import SCHEMAS

DAYS = DayRange(day(0), day(2))
TIME = "2019-01-01T10:00:00Z"


def scan(spark, root, audiences=("a",), log_name=OUTCOME_LOG):
    logs = RawLogs(spark, str(root))
    return logs.read(log_name, logs.find(log_name, audiences, DAYS))


def make_archive(spark, deliveries):
    """Build one audience's outcome log archive from (file day, delivery second, lines) tuples."""
    files, lines = [], []
    for file_id, (file_day, second, file_lines) in enumerate(deliveries):
        files.append(
            (
                file_id,
                "a",
                OUTCOME_LOG,
                day(file_day),
                at(second),
                "user_id,revenue_eur",
            )
        )
        lines += [
            (len(lines) + offset, file_id, line)
            for offset, line in enumerate(file_lines)
        ]
    return DeliveryArchive(
        create_local_df(spark, files, SCHEMAS["log_files"]),
        create_local_df(spark, lines[::-1], SCHEMAS["log_lines"]),
    )


def test_maps_columns_by_each_files_header(spark, tmp_path, caplog):
    file_contents = [
        [
            "ts,user_id,partner_event,revenue_eur",
            f"{TIME},{make_device_id(1)},purchase,5",
        ],
        [
            "revenue_eur,extra,user_id,appsflyer_deduplicated,ts",
            f"5.0,x,{make_device_id(1)},True,{TIME}",
        ],
        ['\ufeff"user_id","ts"\r', f"{make_device_id(1)},{TIME}\r"],
    ]
    for file_day, lines in enumerate(file_contents):
        write_daily_file(tmp_path, "a", OUTCOME_LOG, file_day, lines)

    columns = (
        "file_day",
        "unix_seconds(ts)",
        "user_id",
        "revenue_eur",
        "appsflyer_deduplicated",
    )
    logs = RawLogs(spark, str(tmp_path))
    assert rows_of(
        logs.read(OUTCOME_LOG, logs.find(OUTCOME_LOG, ["a"], DAYS)), *columns
    ) == [
        (day(0), to_epoch_seconds(0), make_device_id(1), 5, None),
        (day(1), to_epoch_seconds(0), make_device_id(1), 5, True),
        (day(2), to_epoch_seconds(0), make_device_id(1), None, None),
    ]
    assert [message.partition(";")[0] for message in caplog.messages] == [
        "Some attributions files lack partner_event",
        "Some attributions files lack partner_event, revenue_eur",
    ]


@pytest.mark.parametrize(
    "field, text",
    [
        (r'"say \"a, b\" \\"', 'say "a, b" \\'),
        (r'"\a\,b"', "a,b"),
        (r"x\,y", "x,y"),
        ('"a ""b"", c"', 'a "b", c'),
        ('"one\n\ntwo\r\nthree\r"', "one\n\ntwo\r\nthree\r"),
        ('5" disk', '5" disk'),
        (" padded ", " padded "),
        ("#hash", "#hash"),
        ('""', None),
    ],
)
def test_quoting_and_escapes_keep_later_fields_aligned(spark, tmp_path, field, text):
    lines = ["user_id,partner_event,revenue_eur", f'{field},",x",7']
    write_daily_file(tmp_path, "a", OUTCOME_LOG, 0, lines)
    assert rows_of(scan(spark, tmp_path), *lines[0].split(",")) == [(text, ",x", 7)]


def test_skips_blank_lines_and_repeated_headers(spark, tmp_path):
    header = "user_id,revenue_eur"
    write_daily_file(
        tmp_path, "a", OUTCOME_LOG, 0, ["", header, "x,1", "", header, "y", "z,tbd"]
    )
    actual = rows_of(scan(spark, tmp_path), "user_id", "revenue_eur")
    assert actual == [("x", 1), ("y", None), ("z", None)]


def test_unclosed_quote_corrupts_only_one_line(spark, tmp_path):
    # The first record is deliberately corrupted.
    write_daily_file(
        tmp_path, "a", OUTCOME_LOG, 0, ["user_id,revenue_eur", '"x,1', "y,2"]
    )
    assert rows_of(scan(spark, tmp_path), "revenue_eur") == [(None,), (2,)]


def find_record_end(text, start):
    """Return the end index of the record at ``start``, or None if its quoting is malformed."""
    state = "start"
    chars = enumerate(text[start:], start)
    for index, char in chars:
        if state == "closed" and char not in '",\r\n':
            return None
        if char == "\\":
            state = "quoted" if state == "quoted" else "plain"
            next(chars, None)
        elif char == '"':
            state = {"quoted": "closed", "plain": "plain"}.get(state, "quoted")
        elif state != "quoted":
            if char in "\r\n":
                return index
            state = "start" if char == "," else "plain"
    return None


def test_records_round_trip_with_any_quoting_and_line_ending(spark, tmp_path):
    rng, expected = random.Random(0), []

    def encode_field(value):
        if rng.random() < 0.3:
            return "".join("\\" * (char != "a") + char for char in value)
        return (
            '"'
            + value.replace("\\", "\\\\").replace('"', rng.choice(['""', '\\"']))
            + '"'
        )

    columns = ["user_id", "partner_event"]
    for file_day, line_ending in enumerate(["\n", "\r\n", "\r"]):
        rows = [
            ["".join(rng.choices('a",\\\r\né', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(1000)
        ]
        text = line_ending.join(
            ",".join(map(encode_field, row)) for row in [["a\nb", *columns], *rows]
        )
        write_daily_file(tmp_path, "a", OUTCOME_LOG, file_day, [text])
        expected += [(row[1] or None, row[2] or None) for row in rows]
    assert_same_rows(rows_of(scan(spark, tmp_path), *columns), expected)


def test_malformed_quoting_splits_like_backtracking_reference_parser(spark, tmp_path):
    rng, expected = random.Random(1), []
    for audience in map(str, range(20)):
        # Everything below the header is deliberately corrupted.
        text = "".join(rng.choices('aa"",\n\n', k=300)) + "\n"
        write_daily_file(
            tmp_path, audience, OUTCOME_LOG, 0, ["user_id" + ",x" * 300, text]
        )
        start = 0
        while start < len(text):
            record_end = find_record_end(text, start)
            end = text.index("\n", start) if record_end is None else record_end
            expected += [(audience, text[start:end], record_end is None)] * (
                end > start
            )
            start = end + 1
    logs = RawLogs(spark, str(tmp_path))
    records_df = logs.records(OUTCOME_LOG, logs.find(OUTCOME_LOG)).filter(IS_DATA_ROW)
    assert_same_rows(
        rows_of(records_df, "audience", "record", "is_malformed"), expected
    )


def test_parses_20_mb_quoted_field_as_single_record(spark, tmp_path):
    embedded_rows = f"\n{'x' * 96},1" * 210_000
    write_daily_file(
        tmp_path, "a", OUTCOME_LOG, 0, ["user_id,revenue_eur", f'"{embedded_rows}",7']
    )
    write_daily_file(
        tmp_path, "a", OUTCOME_LOG, 1, ["user_id", '"' + '\\,""' * 10**6 + '"']
    )
    actual = rows_of(scan(spark, tmp_path), "length(user_id)", "revenue_eur")
    assert actual == [(2 * 10**6, None), (len(embedded_rows), 7)]


def test_parses_many_simple_files_without_shuffle_or_python_udfs(spark, tmp_path):
    audiences = list(map(str, range(spark.sparkContext.defaultParallelism)))
    for audience in audiences:
        write_daily_file(
            tmp_path, audience, OUTCOME_LOG, 0, ["user_id,revenue_eur", '"a,b",1']
        )
    df = scan(spark, tmp_path, audiences)
    assert not re.search("Python|Arrow|Window|Exchange hash", get_physical_plan(df))
    assert rows_of(df, "user_id", "revenue_eur") == [("a,b", 1)] * len(audiences)


def test_parses_single_large_file_in_multiple_partitions(spark, tmp_path):
    write_daily_file(tmp_path, "a", OUTCOME_LOG, 0, ["revenue_eur", *range(40_000)])
    agg_exprs = ("count(DISTINCT revenue_eur)", "count(DISTINCT task)")
    df = scan(spark, tmp_path).selectExpr("*", "spark_partition_id() AS task")
    assert rows_of(df, *agg_exprs) == [(40_000, 8)]


def test_reads_only_requested_files_and_tolerates_missing_ones(spark, tmp_path):
    root = tmp_path / "a [root] of 100%"
    lines = ["ts,user_id,partner_event,revenue_eur", f"{TIME},x,purchase,5"]
    for audience, file_day in [
        ("a", 0),
        ("a", 2),
        ("b/c", 0),
        ("b/c", 1),
        ("b/c", 2),
        ("a", 3),
    ]:
        write_daily_file(root, audience, OUTCOME_LOG, file_day, lines)
    write_daily_file(root, "not asked for", OUTCOME_LOG, 0, lines)

    df = scan(spark, root, ["a", "b/c"])
    assert rows_of(df.groupBy("audience").count()) == [("a", 2), ("b/c", 3)]


def test_discovers_audiences_in_escaped_and_unescaped_directories(spark, tmp_path):
    for audience in ("", "b/c", "50% off"):
        write_daily_file(tmp_path, audience, OUTCOME_LOG, 0, ["user_id", "x"])
    (tmp_path / "50%25 off").rename(tmp_path / "50% off")
    (tmp_path / "50% off" / OUTCOME_LOG / "20191301.csv.gz").write_text("no such day")
    assert rows_of(scan(spark, tmp_path, None), "audience") == [
        ("",),
        ("50% off",),
        ("b/c",),
    ]


@pytest.mark.parametrize("log_name", [EXPOSURE_LOG, OUTCOME_LOG])
def test_missing_or_empty_files_return_empty_df_with_schema(spark, tmp_path, log_name):
    no_files_df = scan(spark, tmp_path / "absent", log_name=log_name)
    write_daily_file(tmp_path, "a", log_name, 0, [])
    write_daily_file(tmp_path, "a", log_name, 1, ["user_id"])
    headers_only_df = scan(spark, tmp_path, log_name=log_name)

    assert no_files_df.isEmpty() and headers_only_df.isEmpty()
    assert no_files_df.dtypes == headers_only_df.dtypes
    assert no_files_df.columns == [*COLUMN_PARSERS[log_name], "audience", "file_day"]


def test_writes_latest_delivery_preserving_line_order(spark, tmp_path):
    lines = [f"user {i},{i}" for i in range(30)]
    archive = make_archive(
        spark, [(0, 9, ["old,1"]), (0, 9, lines), (0, 5, ["older,1"]), (1, 0, [])]
    )
    archive.lay_out(archive.latest(), str(tmp_path), lines_per_part=None)

    def read_gzip_text(file_name):
        return gzip.decompress(
            (tmp_path / "a" / OUTCOME_LOG / file_name).read_bytes()
        ).decode()

    assert read_gzip_text("20190101.csv.gz").splitlines() == [
        "user_id,revenue_eur",
        *lines,
    ]
    assert read_gzip_text("20190102.csv.gz") == "user_id,revenue_eur\n"
    assert rows_of(archive.earliest(), "version.number") == [(2,), (3,)]
    assert rows_of(archive.before(at(5)).latest(), "version.number") == [(3,)]
    with pytest.raises(FileExistsError):
        archive.lay_out(archive.earliest(), str(tmp_path))


def test_lists_missing_files_for_audience_without_deliveries(spark):
    missing_df = make_archive(spark, [(0, 0, [])]).missing(
        [day(0)], audiences=["a", "silent"]
    )
    assert rows_of(missing_df, "path") == [
        ("a/marks_and_spend/20190101.csv.gz",),
        ("silent/attributions/20190101.csv.gz",),
        ("silent/marks_and_spend/20190101.csv.gz",),
    ]


def test_single_delivery_is_written_with_header_first(spark, tmp_path):
    archive = make_archive(spark, [(0, 0, [f"x,{i}" for i in range(50)])])
    archive.lay_out(archive.latest(), str(tmp_path))
    assert [row.revenue_eur for row in scan(spark, tmp_path).collect()] == list(
        range(50)
    )


def test_large_delivery_round_trips_through_part_files(spark, tmp_path):
    lines = [f"x,{i}" for i in range(100)]
    archive = make_archive(spark, [(0, 0, lines), (1, 0, ["y,100"])])
    archive.lay_out(archive.latest(), str(tmp_path), lines_per_part=30)

    part_files = tmp_path.glob(f"a/{OUTCOME_LOG}/20190101.csv.gz/*.gz")
    contents = [gzip.decompress(path.read_bytes()).decode() for path in part_files]
    assert len(contents) > 1 and all(text.startswith("user_id,") for text in contents)
    assert "".join(contents).count("user_id,") == 4
    assert (tmp_path / f"a/{OUTCOME_LOG}/20190102.csv.gz").is_dir()
    expected = [*((day(0), i) for i in range(100)), (day(1), 100)]
    assert rows_of(scan(spark, tmp_path), "file_day", "revenue_eur") == expected
