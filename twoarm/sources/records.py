"""Split CSV files into records using only Spark SQL functions.

Spark's CSV reader applies one header to all files in a scan, and supports either doubled quotes or
backslash escapes but not both, so files are read as text lines instead. Each line is almost always
one record, which ``profile_files`` verifies. Only the files where this does not hold go through
``merge_multiline_records``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from twoarm.frames import named, shuffle_partitions
from twoarm.functions.parsing import (
    ends_in_escape,
    ends_in_quotes,
    field_count,
    is_valid_record,
)
from twoarm.scratch import materialize
from twoarm.sources.filesystem import literal_path

LINES_PER_CHUNK = 20_000

_CHUNK_KEYS = ["path", "stretch"]
_LINE_WINDOW = "PARTITION BY path, stretch ORDER BY place"
_CHUNK_WINDOW = "PARTITION BY path ORDER BY stretch"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read each line as ``record``, with its file ``path``, position (``place``) and ``ending``.

    Both LF and CR terminate a line, so CRLF produces an extra empty line.
    Line positions within a gzip file are consecutive.
    """
    text_df = spark.read.text(list(map(literal_path, paths)), lineSep="\n")
    lines_expr = r"if(contains(text, '\r'), split(text, '\r'), array(text))"
    return (
        text_df.selectExpr(
            "_metadata.file_path AS path", "make_valid_utf8(value) AS text"
        )
        .selectExpr("path", f"{lines_expr} AS lines")
        .selectExpr(
            "path",
            "size(lines) - 1 AS last",
            "posexplode_outer(lines) (number, record)",
        )
        .selectExpr(
            "path",
            "monotonically_increasing_id() AS place",
            "record",
            r"if(number = last, '\n', '\r') AS ending",
        )
    )


def profile_files(records: DataFrame) -> DataFrame:
    """Return the ``header``, its field count (``width``) and record counts for each ``path``.

    ``records`` counts non-empty records. ``unsplit`` counts those with invalid or unclosed quotes.
    ``malformed`` is ``unsplit`` plus the records that have more fields than the header.
    """
    # Including a collect aggregate makes Spark use hash aggregation instead of sorting the lines.
    first_record_aggs = named(
        path="collect_set(path)[0]", first="min_by(record, place)", place="min(place)"
    )
    by_width = (
        records.filter("record <> ''")
        .groupBy(*named(part="xxhash64(path)", width=field_count("record")))
        .agg(*first_record_aggs, *named(records="count(*)"))
    )
    file_stats = by_width.groupBy("path").agg(
        *named(
            header="min_by(first, place)",
            width="min_by(width, place)",
            records="sum(records)",
            unsplit="sum(if(width IS NULL, records, 0))",
            widths="collect_list(struct(width, records))",
        )
    )
    too_wide_count = "aggregate(widths, 0L, (total, own) -> total + if(own.width > width, own.records, 0))"
    return file_stats.selectExpr(
        "* EXCEPT (widths)", f"unsplit + {too_wide_count} AS malformed"
    )


def merge_multiline_records(
    lines: DataFrame, chunk_size: int = LINES_PER_CHUNK
) -> DataFrame:
    """Merge lines separated by quoted or escaped line breaks into records of any length.

    A quote starts a multiline field only if its closing quote yields a well-formed record.
    Otherwise it is treated as unmatched and invalidates only its own line.

    To avoid sorting a whole file in one task, lines are partitioned into chunks of ``chunk_size``,
    which does not affect the result. Quote state is tracked per chunk for both possible start
    states (outside and inside quotes), then one summary row per chunk determines which applies.
    """
    line_states = _accumulate_quote_state(
        _with_field_open_flags(_with_quote_transitions(lines, chunk_size)), _LINE_WINDOW
    )
    prev_record_end = (
        f"max(if(goes_on, NULL, place)) OVER ({_LINE_WINDOW} {_PRECEDING_ROWS_FRAME})"
    )
    record_expr = "array_join(sort_array(collect_list(struct(place, piece))).piece, '')"
    return (
        line_states.join(_compute_chunk_start_states(line_states), _CHUNK_KEYS)
        .select("*", *named(goes_on="is_escaped OR if(begins_inside, stays, opens)"))
        .selectExpr(
            "path",
            "place",
            f"coalesce({prev_record_end}, earlier_end, -1) + 1 AS number",
            "if(goes_on, record || ending, record) AS piece",
        )
        .repartition(shuffle_partitions(lines), "path", "number")
        .groupBy("path", "number")
        .agg(*named(record=record_expr))
        .withColumnRenamed("number", "place")
    )


def _with_quote_transitions(lines: DataFrame, chunk_size: int) -> DataFrame:
    """Add each line's chunk index (``stretch``) and quote state transition flags.

    ``may_open`` and ``stays`` indicate that the line ends inside quotes when it starts outside or
    inside them, respectively. If it closes a quoted field instead, ``closes_well`` indicates that
    the result is well-formed. ``is_escaped`` marks an escaped line break.
    """
    # Include the preceding line in each chunk, since its line break may be escaped.
    chunk_ids = (
        f"explode(sequence(place DIV {chunk_size}, (place + 1) DIV {chunk_size}))"
    )
    # An escaped line break is a literal character, so add a placeholder to both adjacent lines.
    placeholder = "if({}, 'x', '')".format
    padded_text = f"{placeholder(f'lag(is_escaped) OVER ({_LINE_WINDOW})')} || record || {placeholder('is_escaped')}"
    quote_prefixed = """'"' || text"""
    closes_well_expr = f"if(stays, NULL, {is_valid_record(quote_prefixed)})"
    return materialize(
        lines.select("*", *named(stretch=chunk_ids))
        .repartition(shuffle_partitions(lines), *_CHUNK_KEYS)
        .select("*", *named(is_escaped=ends_in_escape("record")))
        .select("*", *named(text=padded_text))
        .filter(f"stretch = place DIV {chunk_size}")
        .select(
            "*",
            *named(
                may_open=ends_in_quotes("text"), stays=ends_in_quotes(quote_prefixed)
            ),
        )
        .select("*", *named(closes_well=closes_well_expr))
        .drop("text")
    )


def _with_field_open_flags(lines: DataFrame) -> DataFrame:
    """Add ``opens``, which is true if ``may_open`` is set and the next closing line is valid."""
    next_close_valid = f"last(closes_well) IGNORE NULLS OVER ({{}} DESC {_PRECEDING_ROWS_FRAME})".format
    chunk_lookahead = (
        lines.groupBy(*_CHUNK_KEYS)
        .agg(*named(closes_well="min_by(closes_well, place) FILTER (WHERE NOT stays)"))
        .select(*_CHUNK_KEYS, *named(closes_later=next_close_valid(_CHUNK_WINDOW)))
    )
    opens_expr = (
        f"may_open AND coalesce({next_close_valid(_LINE_WINDOW)}, closes_later, false)"
    )
    return lines.join(chunk_lookahead, _CHUNK_KEYS).select(
        "*", *named(opens=opens_expr)
    )


def _accumulate_quote_state(transitions: DataFrame, window_spec: str) -> DataFrame:
    """Replace ``opens`` and ``stays`` with the cumulative quote state over ``window_spec``.

    Each row is a state transition: ``opens`` is the end state when starting outside quotes, and
    ``stays`` when starting inside. If they are equal, the row resets the state. Otherwise it
    preserves or toggles it, so the parity of toggles since the last reset gives the current state.
    """
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    reset_offset = f"last(if(opens = stays, flips + int(stays), NULL)) IGNORE NULLS {running_window}"
    return (
        transitions.select(
            "*", *named(flips=f"count_if(opens AND NOT stays) {running_window}")
        )
        .select("*", *named(settled=reset_offset))
        .selectExpr(
            "* EXCEPT (opens, stays, flips, settled)",
            "(flips + coalesce(settled, 0)) % 2 = 1 AS opens",
            "(flips + coalesce(settled, 1)) % 2 = 1 AS stays",
        )
    )


def _compute_chunk_start_states(line_states: DataFrame) -> DataFrame:
    """Compute the parser state at the start of each chunk.

    ``begins_inside`` is true if the chunk starts inside quotes. ``earlier_end`` is the end position
    of the last record completed in an earlier chunk.
    """
    chunks = line_states.groupBy(*_CHUNK_KEYS).agg(
        *named(
            end_from_outside="max(place) FILTER (WHERE NOT (is_escaped OR opens))",
            end_from_inside="max(place) FILTER (WHERE NOT (is_escaped OR stays))",
            opens="max_by(opens, place)",
            stays="max_by(stays, place)",
        )
    )
    record_end = "if(begins_inside, end_from_inside, end_from_outside)"
    return (
        _accumulate_quote_state(chunks, _CHUNK_WINDOW)
        .select(
            "*", *named(begins_inside=f"lag(opens, 1, false) OVER ({_CHUNK_WINDOW})")
        )
        .select(
            "*",
            *named(
                earlier_end=f"max({record_end}) OVER ({_CHUNK_WINDOW} {_PRECEDING_ROWS_FRAME})"
            ),
        )
        .select(*_CHUNK_KEYS, "begins_inside", "earlier_end")
    )
