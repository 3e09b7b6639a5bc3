"""Register a store as a table in the session catalog so analysts can query it with SQL.

``<name>_days`` is an external table partitioned by audience and day, with each partition pointing
at that day's current data directory. ``<name>`` is a view over it with the store's columns.
A refresh updates each changed partition's location atomically, so a query sees every day exactly
once. Data files are never copied, modified or deleted, even when the tables are dropped.
"""

import hashlib
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Row, SparkSession
from pyspark.sql.types import StructType

from twoarm.frames import collect_in_batches
from twoarm.functions.literals import literal
from twoarm.sources.daily_files import DAY_KEYS
from twoarm.sources.day_store import (
    AUDIENCE_FROM_PARTITION,
    LOAD_DAY_KEYS,
    EMPTY_PARTITION,
    DayStore,
)
from twoarm.sources.filesystem import FileSystem

_TABLE_NAME_PATTERN = re.compile(r"(\w+\.)?\w+", re.ASCII)
_STORE_PROPERTY = "twoarm.store"
_LOAD_PROPERTY = "twoarm.load"
_PARTITIONS_PER_STATEMENT = 1000


def publish_table(store: DayStore, name: str) -> None:
    """Create or refresh a store's catalog table, given as ``name`` or ``database.name``.

    The name is recorded in the store so that ``refresh_tables`` can find it. Raises ValueError if
    the name is already used by another catalog object.
    """
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a table's name must be letters, digits and underscores, not {name!r}"
        )
    spark, table = store.spark, f"{name}_days"
    if not _is_published(store, name):
        if spark.catalog.tableExists(name) or spark.catalog.tableExists(table):
            raise ValueError(
                f"the catalog has a {name} or {table} that does not show this store"
            )
        FileSystem(spark, store.root).make_folder(_get_table_location(store, name))
        spark.sql(
            f"""CREATE TABLE {table} ({store.schema}) USING parquet
            PARTITIONED BY (audience, file_day) LOCATION {literal(_get_table_location(store, name))}
            TBLPROPERTIES ('{_STORE_PROPERTY}' = '{_get_table_fingerprint(store, name)}')"""
        )
    column_names = StructType.fromDDL(store.schema).names
    columns = ", ".join(
        AUDIENCE_FROM_PARTITION if column == "audience" else column
        for column in column_names
    )
    _sync_partitions(store, table)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {columns} FROM {table}")


def refresh_tables(store: DayStore) -> None:
    """Refresh the tables registered in this session's catalog for all variants of a store."""
    for path in FileSystem(store.spark, store.root).find(
        f"{store.root}/published", "*/*"
    ):
        variant, name = path.split("/")
        if _is_published(store.as_variant(variant), name):
            _sync_partitions(store.as_variant(variant), f"{name}_days")


def _sync_partitions(store: DayStore, table: str) -> None:
    """Sync partitions changed since the last synced load, and only then record the latest load."""
    spark = store.spark
    last_synced_load = _get_table_properties(spark, table).get(_LOAD_PROPERTY, "")
    if not (new_loads := [load for load in store.loads() if load > last_synced_load]):
        return
    changed_df = (
        store.days()
        .filter(f"load > {literal(last_synced_load)}")
        .join(store.folders(new_loads), LOAD_DAY_KEYS, "left")
    )
    for batch in collect_in_batches(
        changed_df.select(*DAY_KEYS, "copies", "folder"),
        DAY_KEYS,
        _PARTITIONS_PER_STATEMENT,
    ):
        for clause in _build_partition_clauses(batch):
            spark.sql(f"ALTER TABLE {table} {clause}")
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('{_LOAD_PROPERTY}' = '{new_loads[-1]}')"
    )
    spark.catalog.refreshTable(table)


def _build_partition_clauses(partitions: Sequence[Row]) -> list[str]:
    """Build idempotent ALTER TABLE clauses to add, relocate and drop the given partitions."""
    add_specs = []
    relocate_clauses = []
    drop_specs = []
    for audience, day, num_versions, location in partitions:
        spec = f"PARTITION (audience = {literal(audience or EMPTY_PARTITION)}, file_day = '{day}')"
        if location is None:
            drop_specs.append(spec)
            continue
        add_specs.append(f"{spec} LOCATION {literal(location)}")
        if num_versions > 1:
            relocate_clauses.append(f"{spec} SET LOCATION {literal(location)}")
    add_clauses = [f"ADD IF NOT EXISTS {' '.join(add_specs)}"] if add_specs else []
    drop_clauses = [f"DROP IF EXISTS {', '.join(drop_specs)}"] if drop_specs else []
    return add_clauses + relocate_clauses + drop_clauses


def _is_published(store: DayStore, name: str) -> bool:
    if not store.spark.catalog.tableExists(f"{name}_days"):
        return False
    return _get_table_properties(store.spark, f"{name}_days").get(
        _STORE_PROPERTY
    ) == _get_table_fingerprint(store, name)


def _get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def _get_table_location(store: DayStore, name: str) -> str:
    """Return the table's base location, which stays empty."""
    root = unquote(FileSystem(store.spark, store.root).uri(store.root))
    return f"{root}/published/{store.variant}/{name}"


def _get_table_fingerprint(store: DayStore, name: str) -> str:
    return hashlib.sha256(_get_table_location(store, name).encode()).hexdigest()
