"""Check that every query expressible in SQL matches its independent DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import COLUMNS, write_tables
from tests.support import assert_same_table, run_sql, snapshot_mtimes
from twoarm.plans.catalog import QUERIES, needs_work_dir


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
# These queries summarize their own changes to the store, so their output differs on a rerun.
RUN_SUMMARY_QUERIES = [
    "erase_devices",
    "publish_store_tables",
    "refresh_redelivered_days",
    "resume_ingest",
]
RESUMABLE_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if needs_work_dir(name) and name not in RUN_SUMMARY_QUERIES
]


@pytest.fixture(scope="module")
def in_background(request):
    """Run a test's selected cases in a thread pool, since small queries mostly wait on Spark."""
    with ThreadPoolExecutor(4) as pool:

        def submit_cases(test_func, run_query):
            cases = (
                item for item in request.session.items if item.function is test_func
            )
            names = (case.callspec.params["name"] for case in cases)
            return {name: pool.submit(run_query, name) for name in names}

        yield submit_cases
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_samples(in_background, spark, sample_dir):
    def run_query(name):
        return QUERIES[name](spark, sample_dir("sf0.01")).toArrow()

    return in_background(test_on_the_sample_tables, run_query)


@pytest.fixture(scope="module")
def on_awkward(in_background, strained_spark, awkward_dir):
    def run_query(name):
        return QUERIES[name](strained_spark, awkward_dir).toArrow()

    return in_background(test_on_awkward_tables_with_a_flooding_device, run_query)


@pytest.fixture(scope="module")
def run_twice(in_background, spark, awkward_dir, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("work")

    def run_query_twice(name):
        QUERIES[name](spark, awkward_dir, str(work_dir / name))
        assert snapshot_mtimes(work_dir / name)
        return QUERIES[name](spark, awkward_dir, str(work_dir / name)).toArrow()

    return in_background(
        test_a_second_run_in_the_same_folder_gives_the_same_rows, run_query_twice
    )


def assert_matches_sql(futures, name, data_dir):
    expected = run_sql(data_dir, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_table(futures[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_the_sample_tables(on_samples, sample_dir, name):
    assert_matches_sql(on_samples, name, sample_dir("sf0.01"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_awkward_tables_with_a_flooding_device(on_awkward, awkward_dir, name):
    assert_matches_sql(on_awkward, name, awkward_dir)


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
def test_a_second_run_in_the_same_folder_gives_the_same_rows(
    run_twice, awkward_dir, name
):
    assert_matches_sql(run_twice, name, awkward_dir)


@pytest.mark.parametrize("name", RUN_SUMMARY_QUERIES)
def test_rerun_does_not_modify_store(spark, awkward_dir, tmp_path, name):
    QUERIES[name](spark, awkward_dir, str(tmp_path))
    mtimes_before = snapshot_mtimes(tmp_path)
    QUERIES[name](spark, awkward_dir, str(tmp_path))
    assert mtimes_before and snapshot_mtimes(tmp_path) == mtimes_before


@pytest.fixture(scope="module")
def earlier_dir(awkward_dir, tmp_path_factory):
    """Snapshot of the edge-case tables before most redeliveries, with logs ending midweek."""
    tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in COLUMNS
    }
    tables["log_files"] = [
        row for row in tables["log_files"] if row["delivered_at"].day == 14
    ]
    for name in ("marks_and_spend", "attributions"):
        tables[name] = [row for row in tables[name] if row["file_day"].day <= 10]
    return write_tables(tmp_path_factory.mktemp("earlier"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_exposure_files",
        "ingest_outcome_files",
        "lift_report_from_files",
        "merge_user_outcomes",
    ],
)
def test_incremental_run_matches_full_run(
    spark, earlier_dir, awkward_dir, tmp_path, name
):
    QUERIES[name](spark, earlier_dir, str(tmp_path))
    incremental_df = QUERIES[name](spark, awkward_dir, str(tmp_path))
    assert_same_table(
        incremental_df.toArrow(), run_sql(awkward_dir, get_reference_sql(name))
    )
