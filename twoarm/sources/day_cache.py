"""Caches of daily Parquet files with mixed schemas, keyed by path.

    <cache>/<audience>/marks_and_spend/<YYYYMMDD>.parquet
    <cache>/<audience>/attributions/<YYYYMMDD>-<revenue event>.parquet

Spark can only read multiple files in one scan if they share a schema. The executors therefore read
each file's footer first, and the files are then grouped by schema for reading.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from twoarm.frames import iter_sorted_rows, run_in_parallel, named, shuffle_partitions
from twoarm.functions.parsing import parse_day
from twoarm.operators.cleaning import EXPOSURE_LOG, OUTCOME_LOG
from twoarm.scratch import materialize, distribute_package
from twoarm.sources.filesystem import (
    FileSystem,
    list_files,
    literal_path,
    decode_uri_segment_expr,
)

logger = logging.getLogger(__name__)

_DAY_FILE_PATTERN = rf"r'/([^/]+)/(?:{EXPOSURE_LOG}/(\d{{8}})|{OUTCOME_LOG}/(\d{{8}})-([^/]*))\.parquet\z'"
_PATH_EXTRACT_TEMPLATE = f"regexp_extract(uri, {_DAY_FILE_PATTERN}, %d)"
_CACHE_KEY_EXPRS = {
    "log_name": "split_part(uri, '/', -2)",
    "audience": decode_uri_segment_expr(_PATH_EXTRACT_TEMPLATE % 1),
    "file_day": parse_day(
        f"{_PATH_EXTRACT_TEMPLATE % 2} || {_PATH_EXTRACT_TEMPLATE % 3}"
    ),
    "revenue_event": f"if(log_name = '{OUTCOME_LOG}', {decode_uri_segment_expr(_PATH_EXTRACT_TEMPLATE % 4)}, NULL)",
}
CACHE_KEYS = list(_CACHE_KEY_EXPRS)


def find_cached_days(spark: SparkSession, cache_dirs: Iterable[str]) -> DataFrame:
    """Return the ``uri`` and ``CACHE_KEYS`` of each daily file under ``cache_dirs``.

    Missing directories and Parquet files with unexpected names are logged and skipped.
    """
    folders = dict.fromkeys(cache_dirs)
    existing = [
        folder for folder in folders if FileSystem(spark, folder).exists(folder)
    ]
    for folder in sorted(folders.keys() - existing):
        logger.warning("No such cache, skipped: %s", folder)
    uris = list_files(spark, existing, "*.parquet").selectExpr(
        "_metadata.file_path AS uri"
    )
    files = materialize(uris.distinct().select("uri", *named(**_CACHE_KEY_EXPRS)))
    for (uri,) in iter_sorted_rows(files.filter("file_day IS NULL").select("uri")):
        logger.warning("Not named like a cached day, skipped: %s", unquote(uri))
    return files.filter("file_day IS NOT NULL")


def with_schema_fingerprints(files: DataFrame) -> DataFrame:
    """Add ``layout``, a fingerprint of each file's column names and types, reading only footers.

    It is null if PyArrow cannot open the ``uri``, e.g. on file systems that only Spark supports.
    """

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = map(_read_schema_fingerprint, batch["uri"].to_pylist())
            yield batch.append_column("layout", pa.array(fingerprints, pa.string()))

    distribute_package(files.sparkSession)
    repartitioned = files.repartition(shuffle_partitions(files), "uri")
    return materialize(
        repartitioned.mapInArrow(read_footers, f"{files.schema.toDDL()}, layout string")
    )


def read_grouped_by_schema(
    spark: SparkSession, fingerprints_by_uri: Mapping[str, str | None]
) -> list[tuple[list[str], DataFrame]]:
    """Group files by schema fingerprint and return the URIs and DataFrame of each group.

    For files without a fingerprint, Spark reads the footer, which costs one small job per file.
    """

    def read(uris: Iterable[str]) -> DataFrame:
        return spark.read.parquet(*(literal_path(unquote(uri)) for uri in uris))

    fingerprints = dict(fingerprints_by_uri)
    unknown = [uri for uri, fingerprint in fingerprints.items() if fingerprint is None]
    fingerprints.update(
        zip(
            unknown,
            run_in_parallel(spark, lambda uri: str(read([uri]).dtypes), unknown),
        )
    )
    groups: dict[str, list[str]] = {}
    for uri, fingerprint in fingerprints.items():
        groups.setdefault(fingerprint, []).append(uri)
    return list(
        zip(groups.values(), run_in_parallel(spark, read, groups.values()), strict=True)
    )


def _read_schema_fingerprint(uri: str) -> str | None:
    encoded_uri = quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@")
    try:
        file_system, path = pyarrow.fs.FileSystem.from_uri(encoded_uri)
        schema = pq.read_metadata(path, filesystem=file_system).schema
    except (OSError, pa.ArrowException):
        return None
    return str(
        [
            (column.path, column.physical_type, str(column.logical_type))
            for column in schema
        ]
    )
