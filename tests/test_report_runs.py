import csv
import logging
from dataclasses import replace

import pytest

from tests import worked_example as example
from tests.support import (
    EURO,
    HOUR,
    assert_same_rows,
    day,
    make_device_id,
    to_epoch_seconds,
    make_event,
    make_events,
    make_exposures,
    mark,
    rows_of,
    snapshot_mtimes,
    write_daily_file,
)
from twoarm import cli
from twoarm.frames import create_local_df
from twoarm.jobs.reporting import report_from_files, report_from_logs
from twoarm.jobs.runs import reports_for_runs
from twoarm.operators.cleaning import EXPOSURE_LOG, OUTCOME_LOG
from twoarm.operators.metrics import METRIC_LABELS, METRICS
from twoarm.settings import DayRange, ReportSettings
from twoarm.sources import exports
from twoarm.sources.daily_files import COLUMN_PARSERS

SETTINGS = ReportSettings(
    "acme", ["a"], DayRange(day(0), day(1)), groups=example.GROUPS, per_campaign=True
)
FILE_NAME = "acme_2019-01-01_2019-01-02.csv"


@pytest.fixture
def folders(tmp_path):
    """Write the worked example as raw files and return the raw, store and export directories."""
    for log_name, rows in (
        (EXPOSURE_LOG, example.EXPOSURES),
        (OUTCOME_LOG, example.EVENTS),
    ):
        columns = COLUMN_PARSERS[log_name]
        lines = (
            ",".join(str(value or "") for value in row[: len(columns)]) for row in rows
        )
        write_daily_file(
            tmp_path / "files", "a", log_name, 0, [",".join(columns), *lines]
        )
    return [str(tmp_path / name) for name in ("files", "store", "export")]


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_exports_report_from_raw_files_and_reuses_store_on_rerun(
    spark, folders, caplog
):
    _, store_dir, export_dir = folders
    with caplog.at_level(logging.WARNING, "twoarm"):
        report_df = report_from_files(spark, SETTINGS, *folders)
    assert_same_rows(
        rows_of(report_df, *example.SEGMENT_COLUMNS), example.EXPECTED_SEGMENTS
    )
    assert sum("Missing file" in message for message in caplog.messages) == 2

    header, *rows = read_csv_rows(f"{export_dir}/{FILE_NAME}")
    assert header == ["metric", "total", "g", "c_1", "c_2", "c_3"]
    assert [row[0] for row in rows] == list(METRIC_LABELS.values())
    assert rows[2] == ["test group size", "4", "3", "2", "2", ""]

    mtimes_before = snapshot_mtimes(store_dir)
    assert rows_of(report_from_files(spark, SETTINGS, *folders)) == rows_of(report_df)
    assert snapshot_mtimes(store_dir) == mtimes_before


def test_cli_runs_report(spark, folders, capsys):
    raw_dir, store_dir, export_dir = folders
    source_args = ["--files", raw_dir, "--store", store_dir, "--audiences", "a"]
    date_args = ["--days", "2019-01-01", "2019-01-02"]
    cli.main(["ingest", *source_args, *date_args])
    extra_args = ["--group", "a=b=1,2", "--group", "empty=", "--export-user-ids"]
    cli.main(
        [
            "report",
            *source_args,
            *date_args,
            "--customer",
            "acme",
            "--export",
            export_dir,
            *extra_args,
        ]
    )

    assert read_csv_rows(f"{export_dir}/{FILE_NAME}")[0] == [
        "metric",
        "total",
        "a=b",
        "empty",
    ]
    assert exports.read_arm_lists(spark, f"{export_dir}/user_ids").count() == 9
    assert "1.75" in capsys.readouterr().out


def test_cli_assigns_ids_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assign_args = [
        "assign",
        "--ids",
        make_device_id(1),
        "--reshuffle-date",
        "2020-10-25",
        "--control-share",
    ]
    cli.main([*assign_args, "0.2"])
    assert "|0.16701270876615604|control|" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main([*assign_args, "20"])

    output_path = str(tmp_path / "rate")
    cli.main(
        [
            "query",
            "contamination_rate",
            "--tables",
            awkward_dir,
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).first().contaminated > 0


def test_batched_runs_match_individual_runs(spark, tmp_path, caplog):
    exposures_df = make_exposures(
        spark, [*example.EXPOSURES, mark(1, "control", audience="b")]
    )
    duplicate_events = [
        make_event(1, HOUR + 30, 10 * EURO),
        make_event(1, 2 * HOUR, 10 * EURO, file_day=2),
    ]
    events_df = make_events(spark, example.EVENTS + duplicate_events)
    extended_days = DayRange(day(0), day(2))
    runs = {
        1: replace(
            SETTINGS, deduplication="gap", outcome_days=extended_days, alpha=0.9
        ),
        2: replace(SETTINGS, audiences=["a", "b"], groups={}, per_campaign=False),
        3: replace(
            SETTINGS,
            deduplication="collapse",
            outcome_days=extended_days,
            remove_contaminated=False,
        ),
        4: replace(
            SETTINGS,
            revenue_event="app_open",
            use_converters=True,
            groups={"z": [1], "a": [2]},
        ),
        5: replace(SETTINGS, audiences=["nobody"]),
    }
    with caplog.at_level(logging.WARNING, "twoarm"):
        batched_df = reports_for_runs(runs, exposures_df, events_df, str(tmp_path))
    assert "Run 5 has no report: it lacks test or control users" in caplog.messages

    for run_id, settings in runs.items():
        single_run_df = report_from_logs(
            settings, exposures_df, events_df, str(tmp_path / f"alone-{run_id}")
        )
        assert rows_of(
            batched_df.filter(f"run_id = {run_id}").drop("run_id")
        ) == rows_of(single_run_df)
        paths = [
            tmp_path / f"{prefix}-{run_id}" / FILE_NAME for prefix in ("run", "alone")
        ]
        assert (
            read_csv_rows(paths[0]) == read_csv_rows(paths[1])
            if run_id < 5
            else not paths[0].exists()
        )


def test_export_preserves_edge_case_segment_names_and_order(spark, tmp_path):
    names = ["metric", "", 'Vidéo, "premium"', "two\nlines", " x ", "a.b"]
    settings = replace(
        SETTINGS, groups=dict.fromkeys([*names, "total"], [1]), per_campaign=False
    )
    logs = make_exposures(spark, example.EXPOSURES), make_events(spark, example.EVENTS)
    report_df = report_from_logs(settings, *logs, str(tmp_path))

    assert read_csv_rows(tmp_path / FILE_NAME)[0] == ["metric", "total", *names]
    matrix_df = exports.report_matrix(report_df, ["total", *names])
    assert matrix_df.columns == ["position", "metric", "total", *names]
    assert {row[1]: row.total for row in matrix_df.collect()} == pytest.approx(
        example.EXPECTED_TOTALS | {"significant": 0}
    )


def test_exports_many_segments_to_single_ordered_file(strained_spark, tmp_path):
    report_df = strained_spark.range(20_000).selectExpr(
        "CASE WHEN id = 0 THEN 'total' WHEN id < 3 THEN 'group' ELSE 'campaign' END segment_kind",
        "coalesce(get(array('total', 'c_7', 'c_7 (group)'), int(id)), 'c_' || id) AS segment",
        "if(id < 3, NULL, id) AS campaign_id",
        *(
            f"double(nullif(id, 19999) + {n}) AS {metric}"
            for n, metric in enumerate(METRICS)
        ),
    )
    path = exports.write_report(report_df.repartition(5), str(tmp_path / "wide.csv"))

    header, *rows = read_csv_rows(path)
    assert [file.name for file in tmp_path.glob("*.csv")] == ["wide.csv"]
    assert header[:4] == ["metric", "total", "c_7 (group)", "c_7 (group) (group)"]
    assert header[4:] == [f"c_{id_}" for id_ in range(3, 20_000)]
    for n, (row, label) in enumerate(zip(rows, METRIC_LABELS.values(), strict=True)):
        assert row == [label, *(f"{id_ + n}.0" for id_ in range(19_999)), ""]
    assert exports.read_report(strained_spark, path).count() == 20_000 * len(METRICS)
    assert exports.to_report_cells(report_df).count() == 20_000 * len(METRICS)


def test_legacy_tables_take_precedence_and_filters_apply_only_to_raw_rows(
    spark, folders
):
    def compute_revenue(**options):
        report_df = report_from_files(
            spark, SETTINGS, *folders, refresh=True, **options
        )
        return report_df.filter("segment_kind = 'total'").first().test_revenue

    header = "ts,user_id,partner_event,revenue_eur"
    lines = [
        f"2019-01-02T10:00,{make_device_id(1)},purchase,{euros * EURO}"
        for euros in (1, 500)
    ]
    write_daily_file(folders[0], "a", OUTCOME_LOG, 1, [header, *lines])
    schema = (
        "ts int, user_id string, revenue_eur bigint, audience string, file_day date"
    )
    legacy_df = create_local_df(
        spark,
        [(to_epoch_seconds(HOUR), make_device_id(1), 700 * EURO, "a", day(0))],
        schema,
    )
    row_filters = {
        OUTCOME_LOG: lambda raw_df: raw_df.filter(f"revenue_eur < {100 * EURO}")
    }

    assert (
        compute_revenue(old_tables={OUTCOME_LOG: [legacy_df]}, keep=row_filters) == 701
    )
    assert (compute_revenue(), compute_revenue(keep=row_filters)) == (1201, 701)


def test_rerun_overwrites_arm_lists(spark, tmp_path):
    root = str(tmp_path)
    exports.write_arm_lists(
        make_exposures(spark, [mark(1, "test"), mark(2, "control")]), root
    )
    exports.write_arm_lists(
        make_exposures(spark, [mark(3, "test"), mark(3, "test", 5)]), root
    )
    assert rows_of(exports.read_arm_lists(spark, root)) == [
        ("a", day(0), "test", make_device_id(3))
    ]

    exports.write_arm_lists(make_exposures(spark, []), root)
    assert exports.read_arm_lists(spark, root).isEmpty()


def test_rerun_overwrites_suppression_lists_and_ids_round_trip(spark, tmp_path):
    schema = (
        "audience string, user_id string, control_audiences bigint, held_out_by string"
    )
    rows = [
        ("a", id_, 1, "")
        for id_ in ("", " x ", "\ufeff#", 'q"\\', "two\r\nlines", "user_id")
    ]
    for suppression_rows in (rows + [("b", "x", 2, "a")], rows, []):
        exports.write_suppression_lists(
            create_local_df(spark, suppression_rows, schema), str(tmp_path)
        )
        assert rows_of(exports.read_suppression_lists(spark, str(tmp_path))) == sorted(
            suppression_rows
        )


@pytest.mark.parametrize(
    "change", [{"audiences": "a"}, {"deduplication": "yes"}, {"alpha": 5}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(SETTINGS, **change)
