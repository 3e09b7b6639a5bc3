"""Check that multiline records are reassembled regardless of where a file is split into chunks."""

import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from twoarm.sources.records import (
    _with_quote_transitions,
    merge_multiline_records,
    read_lines,
)

# Synthetic fields covering every way to embed a line break in a value.
FIELDS = [
    "",
    "a",
    '"b,c"',
    '"d\ne"',
    '"\n\n"',
    '"f""\n""g"',
    "h\\\ni",
    '"j\\"\r\nk"',
    '"l\\\n"',
]


def write_and_read_lines(spark, directory, texts):
    paths = [directory / f"{index:03d}.gz" for index in range(len(texts))]
    for path, text in zip(paths, texts):
        path.write_bytes(gzip.compress(text.encode()))
    return read_lines(spark, map(str, paths))


def collect_records(lines_df, lines_per_chunk):
    rows = (
        merge_multiline_records(lines_df, lines_per_chunk)
        .select("path", "place", "record")
        .collect()
    )
    return [record for _, _, record in sorted(rows)]


@pytest.mark.parametrize("stretch_lines", [1, 2, 7])
def test_records_round_trip_in_order(spark, tmp_path, stretch_lines):
    rng = random.Random(stretch_lines)
    files = [[",".join(rng.choices(FIELDS, k=3)) for _ in range(40)] for _ in range(10)]
    lines_df = write_and_read_lines(
        spark, tmp_path, ["\n".join(records) + "\n" for records in files]
    )
    assert collect_records(lines_df, stretch_lines) == sum(files, [])


def test_unbalanced_quotes_parse_identically_for_any_chunk_size(
    strained_spark, tmp_path
):
    rng = random.Random(0)
    # Synthetic, deliberately malformed input.
    texts = ["".join(rng.choices('a,,""\n\n\\\r', k=300)) for _ in range(40)]
    lines_df = write_and_read_lines(strained_spark, tmp_path, texts)
    assert (
        collect_records(lines_df, 1)
        == collect_records(lines_df, 5)
        == collect_records(lines_df, 2**33)
    )


def test_lines_of_single_file_are_distributed_across_partitions(spark, tmp_path):
    lines_df = write_and_read_lines(spark, tmp_path, ['a,"b\nc"\n' * 20_000])
    partition_sizes = dict(
        _with_quote_transitions(lines_df, 100)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == 40_000
        and max(partition_sizes.values()) < 8_000
    )
