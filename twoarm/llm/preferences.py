"""Format conversation pairs for preference training, using only built-in DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    floor,
    get,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters used to render a turn, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, self._written), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: the rendered span of each trained turn's text and end marker."""
        lengths = transform(
            turns, lambda turn: length(self._written(turn)).cast("bigint")
        )

        def loss_span(turn: Column, end: Column) -> Column:
            start = end - length(self._body(turn))
            span = struct(start.alias("start"), end.alias("end"))
            return when(turn["role"] == self.trained_role, span)

        return array_compact(zip_with(turns, _prefix_sums(lengths), loss_span))

    def _written(self, turn: Column) -> Column:
        return concat(self._head(turn), self._body(turn))

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build training pairs from two tables of turns (``conv_id``, ``turn``, ``role``, ``text``).

    The longest common prefix of turns, matched on turn number, role and text, is rendered once as
    ``prompt``, with its length in ``prompt_turns``. The remaining turns become the ``chosen`` and
    ``rejected`` completions. ``chosen_mask`` and ``rejected_mask`` list the spans to train on as
    0-based, end-exclusive character offsets, and ``is_usable`` is true if both are non-empty.

    Each conversation becomes one row regardless of length, since a completion needs its full
    prompt. Duplicate turns are removed map-side, so only data that the row keeps is shuffled.

    Null text is treated as empty, a null role becomes ``unknown``, and a null turn number sorts
    first. Duplicate rows count once, and turns with the same number are ordered by role and text.
    Rows with a null ``conv_id`` are dropped. A conversation missing from one side has an empty
    prompt and an empty completion on that side; identical conversations go entirely into the
    prompt. Long texts are not truncated, other columns are ignored, and empty inputs return no
    rows.
    """
    turns = _normalize_turns(chosen, "chosen").unionByName(
        _normalize_turns(rejected, "rejected")
    )
    turn = struct("turn", "role", "text")
    side_aggs = (
        sort_array(collect_set(when(col("side") == side, turn))).alias(side)
        for side in _SIDES
    )
    grouped = (
        turns.groupBy("conv_id")
        .agg(*side_aggs)
        .withColumn("prompt_turns", _common_prefix_length())
    )
    prompt_turns = col("prompt_turns")
    completions = {side: F.slice(side, prompt_turns + 1, size(side)) for side in _SIDES}
    pairs = grouped.select(
        "conv_id",
        "prompt_turns",
        template.render(F.slice("chosen", 1, prompt_turns)).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in _SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in _SIDES),
    )
    return pairs.selectExpr(
        "*", "size(chosen_mask) > 0 AND size(rejected_mask) > 0 AS is_usable"
    )


def _normalize_turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
        f"'{side}' AS side",
    )


def _common_prefix_length() -> Column:
    matches = zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) passes with a Hillis-Steele scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    levels = sequence(lit(0), floor(log2(size(values) + 1)))
    return aggregate(levels, values, scan_step)
