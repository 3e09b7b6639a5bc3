"""Test physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from tests.support import get_physical_plan, write_daily_file
from twoarm.frames import Tally
from twoarm.jobs import runs
from twoarm.jobs.ingestion import LogStore
from twoarm.operators.assignment import assign_arms
from twoarm.operators.cleaning import LOG_NAMES, RAW_MONEY_COLUMNS
from twoarm.operators.segments import Segments, compute_segment_totals
from twoarm.plans import loading
from twoarm.plans.catalog import QUERIES
from twoarm.scratch import materialize
from twoarm.sources.daily_files import COLUMN_PARSERS, RawLogs
from twoarm.sources.tables import TableReader


def scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", get_physical_plan(df))
    return [re.findall(r"(\w+):", schema) for schema in schemas]


@pytest.fixture
def tables(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return TableReader(session, sample_dir("sf0.001"))


def test_totals_shuffle_each_log_once_with_column_pruning_and_pushdown(tables):
    totals_df = compute_segment_totals(
        tables.exposures(), tables.purchases(), Segments()
    )
    plan = get_physical_plan(totals_df)

    assert len(re.findall(r"Exchange hashpartitioning\(user_key", plan)) == 2
    assert "EqualTo(partner_event,purchase)" in plan
    assert scanned_columns(totals_df) == [
        ["ts", "user_id", "ab_test_group", "cost_eur", "event_type"],
        ["ts", "user_id", "partner_event", "revenue_eur"],
    ]


@pytest.mark.parametrize("groups", [1, 500])
def test_scans_each_log_once_regardless_of_segment_count(tables, groups):
    segments = Segments.of(
        tables.spark, {f"group {n}": [n] for n in range(groups)}, True
    )
    totals_df = compute_segment_totals(tables.exposures(), tables.purchases(), segments)
    assert len(scanned_columns(totals_df)) == 2
    assert get_physical_plan(totals_df).count("Window [") == 1


def test_filtered_assignment_hashes_once_without_shuffle(tables):
    control_df = assign_arms(tables.read("audience_members"), 0.2, salt=1).filter(
        "arm = 'control'"
    )
    plan = get_physical_plan(control_df)
    assert plan.count("sha1(") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["dedup_outcomes_gap", "dedup_outcomes_collapse"])
def test_deduplication_uses_one_shuffle_and_no_sort(tables, name):
    plan = get_physical_plan(QUERIES[name](tables.spark, tables.root))
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan and "Window" not in plan


def test_filtered_csv_scan_splits_each_line_once(tables):
    records_df = loading.scan_daily_csv(tables.spark, tables.root)
    plan = get_physical_plan(
        records_df.filter("ts > 0 AND campaign_id > 0 AND length(user_id) = 36")
    )
    assert plan.count("regexp_extract_all(") == plan.count("FileScan text") == 1


@pytest.mark.parametrize("log_name", LOG_NAMES)
def test_filtered_ingestion_codegen_stays_under_jit_method_size_limit(
    tables, tmp_path, monkeypatch, capsys, log_name
):
    def explain_and_tally(df, **counters):
        df.explain("codegen")
        return Tally(df, **counters)

    monkeypatch.setattr("twoarm.jobs.ingestion.Tally", explain_and_tally)
    tables.spark.conf.set("spark.sql.adaptive.enabled", "false")
    write_daily_file(
        tmp_path, "a", log_name, 0, [",".join(COLUMN_PARSERS[log_name]), ","]
    )
    logs = RawLogs(tables.spark, str(tmp_path))
    filters = {
        log_name: f"hour(ts) BETWEEN 8 AND 20 AND {RAW_MONEY_COLUMNS[log_name]} > 0"
    }
    LogStore(tables.spark, str(tmp_path / "store"), keep=filters).ingest(
        logs, logs.find(log_name)
    )

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_multiple_runs_scan_each_log_once_and_aggregate_before_fan_out(
    tables, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("twoarm.jobs.runs.materialize", capture_plan_and_materialize)
    monkeypatch.setattr(
        "twoarm.operators.report.materialize", capture_plan_and_materialize
    )
    QUERIES["lift_reports_for_runs"](tables.spark, tables.root)
    scanned_logs = re.findall(
        r"(marks_and_spend|attributions)\.parquet", "".join(plans)
    )
    assert sorted(scanned_logs) == ["attributions", "marks_and_spend"]

    run_exposures_df = runs.aggregate_run_exposures(
        tables.exposures(), runs.read_runs(tables.read("report_runs"))
    )
    assert (
        "run_id"
        not in get_physical_plan(run_exposures_df)
        .partition("HashAggregate")[2]
        .partition("FileScan")[0]
    )
