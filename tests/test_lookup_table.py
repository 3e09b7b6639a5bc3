"""Key lookups skip irrelevant row groups and return the same rows as a full table scan."""

import pytest

from tests.support import rows_of
from twoarm.sources.batch_tables import KeyedTable, LookupTable

SCHEMA = "key bigint, value bigint"


@pytest.fixture
def session(spark):
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    return non_aqe_session


def changes(session, stop, step, value):
    return session.range(0, stop, step).selectExpr("id AS key", f"{value}L AS value")


def scanned_rows(plan):
    node_rows = (
        plan.metrics().apply("numOutputRows").value()
        if "parquet" in plan.nodeName()
        else 0
    )
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return node_rows + sum(map(scanned_rows, children))


@pytest.mark.parametrize("size", [400_000, 1_600_000])
def test_scanned_rows_scale_with_key_count_not_table_size(session, tmp_path, size):
    table = LookupTable(session, str(tmp_path), SCHEMA, ["key"])
    table.rows_per_row_group = 2000
    table.merge(0, changes(session, size, 1, 7))

    matched_df = table.records(among=changes(session, 20_000, 1000, 0).select("key"))
    assert rows_of(matched_df) == [(key, 7, False, 0) for key in range(0, 20_000, 1000)]
    assert (
        20 <= scanned_rows(matched_df._jdf.queryExecution().executedPlan()) <= 22 * 2000
    )


@pytest.mark.parametrize("first_writer", [LookupTable, KeyedTable])
def test_lookup_reflects_upserts_deletes_and_compaction(spark, tmp_path, first_writer):
    first_writer(spark, str(tmp_path), SCHEMA, ["key"]).merge(
        0, changes(spark, 60, 1, 0)
    )
    table = LookupTable(spark, str(tmp_path), SCHEMA, ["key"], rewrite_every=2)
    expected = {key: (key, 0, False, 0) for key in range(60)}
    int_keys_df = spark.range(0, 90, 3).selectExpr("int(id) AS key")
    for batch_id, step in enumerate((2, 5, 7), 1):
        table.merge(batch_id, changes(spark, 80, step, step), deleted="key % 4 = 0")
        expected |= {
            key: (key, step, key % 4 == 0, batch_id) for key in range(0, 80, step)
        }
        expected_matches = sorted(row for key, row in expected.items() if key % 3 == 0)
        assert rows_of(table.records(among=int_keys_df)) == expected_matches
    assert rows_of(table.records()) == sorted(expected.values())


def test_lookup_handles_empty_table_empty_key_set_and_large_key_set(spark, tmp_path):
    table = LookupTable(spark, str(tmp_path), SCHEMA, ["key"])
    keys_df = changes(spark, 100_000, 2, 0).select("key")
    assert table.records(among=keys_df).isEmpty()
    table.merge(0, changes(spark, 60_000, 1, 1))
    assert table.records(among=keys_df.filter("false")).isEmpty()
    assert table.records(among=keys_df).count() == 30_000
