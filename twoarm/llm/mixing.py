"""Resample sources to target weights with a per-source epoch cap, using only DataFrame functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from twoarm.frames import named, shuffle_partitions, sum_columns
from twoarm.llm.rows import with_row_index
from twoarm.operators.skew import look_up
from twoarm.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Null-safe join key for a source. Sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('+', source), '-') AS source_key"
# Low bits of the 63-bit sampling hash (``draw``) left unresolved at each pass of the cutoff search.
_BUCKET_SHIFTS = (63, 55, 47, 0)
# Number of candidate draws per source in the first top-up iteration; later iterations try more.
_DRAWS_PER_STEP = 32


@dataclass(frozen=True)
class MixSettings:
    """Mix size (``budget`` times the corpus word count) and per-source cap (``max_epochs``)."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs > 0):
            raise ValueError(
                "budget must not be negative and max_epochs must be positive"
            )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct().selectExpr("source", _SOURCE_KEY)
    weight = lit([float(weight) for weight in cycle])[col("place") % len(cycle)]
    return with_row_index(sources, "source_key", "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many copies of each row (``doc_id``, ``text``, ``source``) go into the mix.

    The budget is split between sources in proportion to ``weights`` (``source``, ``weight``). A
    source that would exceed ``max_epochs`` is capped and the excess is redistributed, until none
    exceeds it. Every document is included once per full epoch of its source. The remaining partial
    epoch is sampled in a seeded random order, skipping documents that no longer fit. The result is
    within half a document of the target, usually half of a short one, regardless of partitioning.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (per source, in words),
    ``taken`` (words across all copies), ``copies`` and ``source``.

    Null is treated as a regular source, a null text has size 0, and a null id is passed through. A
    source without a positive, finite weight is not sampled; multiple weights for a source are
    summed. If the budget cannot be met, all weighted sources stop at their cap. Rows with the same
    id and text are sampled together as one document. Long texts are counted in full, other columns
    are ignored, and empty input returns no rows.
    """
    doc_sizes = _compute_document_sizes(documents, settings)
    with_quotas = look_up(
        doc_sizes,
        _compute_quotas(doc_sizes, weights, settings),
        "source_key",
        by="draw",
    )
    return with_quotas.withColumn("copies", _copy_count()).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the rows of ``documents`` unchanged, each repeated as specified by ``plan_mix``."""
    quotas = _compute_quotas(
        _compute_document_sizes(documents, settings), weights, settings
    )
    rows = documents.select(
        struct("*").alias("row"), expr(_SOURCE_KEY), _sampling_hash(settings)
    )
    with_quotas = look_up(rows, quotas, "source_key", by="draw")
    repeats = explode(array_repeat(lit(0), _copy_count().cast("int")))
    return with_quotas.select("row", repeats).select("row.*")


def _sampling_hash(settings: MixSettings) -> Column:
    return shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", "text"), 1).alias(
        "draw"
    )


def _copy_count() -> Column:
    return expr(
        "epochs + if(draw <= last_draw OR array_contains(spare_draws, draw), 1, 0)"
    )


def _compute_document_sizes(documents: DataFrame, settings: MixSettings) -> DataFrame:
    size = (
        regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    columns = ["doc_id", "source", expr(_SOURCE_KEY), size, _sampling_hash(settings)]
    return materialize(documents.select(*columns))


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, target, full epochs and the draws that get one extra copy."""
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    weights_by_source = valid_weights.selectExpr(
        _SOURCE_KEY, "double(weight) AS weight"
    ).groupBy("source_key")
    sources = materialize(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights_by_source.agg(*sum_columns("weight")), "source_key", "left")
        .fillna({"weight": 0.0})
        .withColumn("cap", col("source_size") * float(settings.max_epochs))
    )
    quotas = (
        sources.withColumn("target", _water_fill(sources, settings.budget))
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
        )
        .selectExpr("*", "target - epochs * source_size AS missing")
    )
    cutoffs = _find_sampling_cutoffs(doc_sizes, quotas)
    return materialize(
        quotas.select("source_key", "source_size", "target", "epochs")
        .join(cutoffs.drop("missing"), "source_key", "left")
        .join(_select_top_up_draws(doc_sizes, cutoffs), "source_key", "left")
    )


def _water_fill(sources: DataFrame, budget: float) -> Column:
    """Compute each source's target by water-filling.

    Raises the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    level = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * level >= col("cap"))
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return least("cap", col("weight") * level)
        level = next_level


def _find_sampling_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each source's last draw before its cumulative size reaches ``missing``, and the shortfall.

    Uses a radix search: draws are split into 256 buckets, whose totals show which one contains the
    cutoff. After a second pass, only 1 in 65,536 of a source's documents remains to be sorted.
    """
    preceding_size = "sum(size) OVER (PARTITION BY source_key ORDER BY finer) - size"
    cutoff_buckets = quotas.selectExpr("source_key", "0L AS stretch", "missing")
    for shift, next_shift in pairwise(_BUCKET_SHIFTS):
        cutoff_buckets = materialize(
            look_up(doc_sizes, cutoff_buckets.drop("size"), "source_key", by="draw")
            .filter(shiftright("draw", shift) == col("stretch"))
            .groupBy(
                "source_key", "missing", shiftright("draw", next_shift).alias("finer")
            )
            .agg(*sum_columns("size"))
            .selectExpr(
                "source_key",
                "finer AS stretch",
                f"missing - ({preceding_size}) missing",
                "size",
            )
            .filter("missing > 0 AND missing <= size")
        )
    return cutoff_buckets.selectExpr(
        "source_key", "stretch - 1 AS last_draw", "missing"
    )


def _select_top_up_draws(doc_sizes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Greedily fill each source's shortfall with the next draws that fit, until none does.

    The shortest remaining document is then added if overshooting gets closer to the target.
    """
    candidates = materialize(
        look_up(doc_sizes, cutoffs, "source_key", by="draw")
        .filter("draw > last_draw AND size > 0 AND size < 2 * missing")
        .groupBy("source_key", "draw")
        .agg(*sum_columns("size"))
    )
    greedy_fill_sql = """aggregate(coalesce(next, array()), struct(missing, draws),
        (so_far, spare) -> if(spare.size > so_far.missing, so_far, struct(
            so_far.missing - spare.size AS missing, array_append(so_far.draws, spare.draw) AS draws
        )))"""
    update_columns = named(
        filled=greedy_fill_sql, last_draw="coalesce(array_max(next.draw), last_draw)"
    )
    shortfalls = cutoffs.selectExpr("*", "CAST(array() AS array<bigint>) draws")
    batch_size = _DRAWS_PER_STEP
    while True:
        with_shortfalls = look_up(candidates, shortfalls, "source_key", by="draw")
        eligible = with_shortfalls.filter("draw > last_draw AND size <= missing")
        if eligible.isEmpty():
            break
        updated = shortfalls.join(
            _smallest_draws_per_source(eligible, batch_size), "source_key", "left"
        )
        updated = updated.select("source_key", *update_columns).select(
            "source_key", "last_draw", "filled.*"
        )
        shortfalls = materialize(updated)
        batch_size = 4 * batch_size

    overshoot_candidates = with_shortfalls.filter(
        "size < 2 * missing AND NOT array_contains(draws, draw)"
    )
    overshoot_draws = overshoot_candidates.groupBy("source_key").agg(
        *named(over="min(struct(size, draw)).draw")
    )
    top_up_sql = "array_compact(array_append(draws, over)) AS spare_draws"
    return shortfalls.join(overshoot_draws, "source_key", "left").selectExpr(
        "source_key", top_up_sql
    )


def _smallest_draws_per_source(candidates: DataFrame, limit: int) -> DataFrame:
    """Collect each source's ``limit`` smallest draws into ``next``.

    The top-k is taken per task, then per group of tasks (``lane``), then globally.
    """
    lane_sql = (
        f"spark_partition_id() DIV {math.isqrt(shuffle_partitions(candidates))} AS lane"
    )
    top_k = candidates.selectExpr("source_key", "draw", "size", lane_sql)
    for partition_keys in ("source_key, lane", "source_key"):
        row_number = expr(
            f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY draw)"
        )
        top_k = top_k.withColumn("place", row_number).filter(col("place") <= limit)
    sorted_draws = named(next="sort_array(collect_list(struct(draw, size)))")
    return top_k.groupBy("source_key").agg(*sorted_draws)
