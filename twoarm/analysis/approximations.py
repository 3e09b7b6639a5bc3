"""Low-cost approximate metrics from sketches and samples, with known error bounds."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from twoarm.frames import group_by_salted, named, shuffle_partitions
from twoarm.functions.hashing import user_key
from twoarm.functions.literals import array_literal, literal
from twoarm.operators.cleaning import ARM_NAME, EXPOSURE_LOG, IS_MARK, OUTCOME_LOG
from twoarm.operators.conversions import conversion_rows, with_conversions
from twoarm.operators.enrolment import get_enrolled_users
from twoarm.operators.metrics import ARM_CONDITIONS, split_aggs_by_arm
from twoarm.operators.ordering import Ordered, RunningAggregate
from twoarm.scratch import materialize
from twoarm.sources.batch_tables import KeyedTable, publish

# Theta sketches retain 2^n hashes; relative error is ~2^(-n/2): 1.1% for reach, 0.55% for overlaps.
REACH_PRECISION = 13
OVERLAP_PRECISION = 15

_AUDIENCES_PER_BLOCK = 16
_SAMPLE_BUCKETS = 2**20


class ReachSketches:
    """Persisted theta sketches of the marked users per audience, arm and file day.

    Sketches are mergeable, so distinct users can be estimated for any date range without
    rescanning the log.
    """

    _KEYS = ("audience", "arm", "file_day")
    _SCHEMA = "audience string, arm string, file_day date, marks bigint, sketch binary"
    _TOTALS = {
        "marks": "sum(marks)",
        "users": f"theta_sketch_estimate(theta_union_agg(sketch, {REACH_PRECISION}))",
    }

    def __init__(self, spark: SparkSession, root: str):
        self._table = KeyedTable(spark, root, self._SCHEMA, self._KEYS)

    def update(self, exposures: DataFrame) -> None:
        """Upsert sketches by audience, arm and file day. The input must hold complete file days."""
        marks = exposures.filter(IS_MARK).selectExpr("*", f"{ARM_NAME} AS arm")
        sketches = _sketch_users(marks, self._KEYS, REACH_PRECISION, count_as="marks")
        self._table.merge(self._table.last_number() + 1, sketches)

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return marks and estimated distinct users per audience and arm for a file day range."""
        sketches = self._table.read().filter(
            f"file_day BETWEEN {literal(start_date)} AND {literal(end_date)}"
        )
        return sketches.groupBy("audience", "arm").agg(*named(**self._TOTALS))

    def rolling(self, days: int = 7) -> DataFrame:
        """Return marks and estimated distinct users in the ``days`` ending on each stored day."""
        return (
            self._table.read()
            .selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
            .groupBy("audience", "arm", *named(file_day="date_add(file_day, age)"))
            .agg(*named(**self._TOTALS, has_marks="min(age) = 0"))
            .filter("has_marks")
            .drop("has_marks")
        )


def audience_overlap(members: DataFrame) -> DataFrame:
    """Estimate the union and intersection size of each audience pair, from one sketch per audience.

    Audiences are hashed into blocks, and the self-join is partitioned by block pair. Each sketch is
    therefore shuffled once per block instead of once per audience.
    """
    keyed_members = members.filter("user_id IS NOT NULL").select(
        "*", *named(user_key=user_key("user_id"))
    )
    sketches = materialize(
        _sketch_users(keyed_members, ["audience"], OVERLAP_PRECISION)
    )
    num_blocks = max(1, math.ceil(sketches.count() / _AUDIENCES_PER_BLOCK))
    join_keys = ["block_a", "block_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return sketches.selectExpr(
            f"audience AS audience_{side}",
            f"sketch AS sketch_{side}",
            f"pmod(hash(audience), {num_blocks}) AS block_{side}",
            f"explode(sequence(0, {num_blocks - 1})) AS block_{other_side}",
        ).repartition(min(num_blocks**2, shuffle_partitions(sketches)), *join_keys)

    pairs = (
        build_join_side("a", "b")
        .hint("shuffle_merge")
        .join(build_join_side("b", "a"), join_keys)
    )
    return pairs.filter("audience_a < audience_b").selectExpr(
        "audience_a",
        "audience_b",
        f"theta_sketch_estimate(theta_union(sketch_a, sketch_b, {OVERLAP_PRECISION})) union_users",
        """least(theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)), union_users)
           AS shared_users""",
    )


def order_value_quantiles(
    exposures: DataFrame,
    outcomes: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute percentiles of the non-null conversion amounts per arm.

    Conversions are counted per distinct amount and then ranked in range partitions, which is exact
    and avoids processing a whole arm in a single task.
    """
    conversions = conversion_rows(
        exposures, outcomes.filter("revenue_micros IS NOT NULL")
    )
    histogram = conversions.groupBy("revenue_micros").agg(
        *named(**split_aggs_by_arm(count="count(*)"))
    )
    spans = ("so_far", "all")
    running_aggs = {
        f"{arm}_{span}": RunningAggregate("sum", f"{arm}_count", span)
        for arm in ARM_CONDITIONS
        for span in spans
    }
    stack_args = ", ".join(
        f"'{arm}', {arm}_count, {arm}_so_far, {arm}_all" for arm in ARM_CONDITIONS
    )
    return (
        Ordered.by(histogram, "revenue_micros")
        .with_running(**running_aggs)
        .rows.selectExpr(
            "revenue_micros",
            f"stack(2, {stack_args}) AS (arm, here, up_to, conversions)",
        )
        .selectExpr("*", f"explode({array_literal(percentiles, 'int')}) AS percentile")
        .selectExpr(
            "*", "greatest((conversions * percentile + 99) DIV 100, 1) AS place"
        )
        .filter("place > up_to - here AND place <= up_to")
        .select("arm", "percentile", "conversions", "revenue_micros")
    )


def sample_users(log: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Return all rows for a deterministic sample of ``share`` of the users.

    For a given seed, selection depends only on the user id, so it is consistent across logs and
    runs. It is independent of the assignment hash.
    """
    bucket_expr = f"pmod(xxhash64({seed}L, user_key), {_SAMPLE_BUCKETS})"
    return log.filter(f"{bucket_expr} < {share * _SAMPLE_BUCKETS!r}")


def write_user_sample(
    exposures: DataFrame,
    events: DataFrame,
    root: str,
    share: float = 0.1,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Write a user-level sample of both logs under ``root`` and return the written tables."""
    return (
        publish(sample_users(exposures, share, seed), f"{root}/{EXPOSURE_LOG}"),
        publish(sample_users(events, share, seed), f"{root}/{OUTCOME_LOG}"),
    )


def converter_rates(exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the user count and converter rate per arm, as a quick summary of a test."""
    users = with_conversions(get_enrolled_users(exposures), outcomes)
    return users.groupBy(*named(arm=ARM_NAME)).agg(
        *named(users="count(*)", converter_rate="count_if(conversions > 0) / count(*)")
    )


def _sketch_users(
    df: DataFrame, keys: Sequence[str], precision: int, count_as: str = "row_count"
) -> DataFrame:
    """Return the row count and a theta ``sketch`` of ``user_key`` for each group."""
    return (
        group_by_salted(df, *keys)
        .agg(*named(size="count(*)", sketch=f"theta_sketch_agg(user_key, {precision})"))
        .groupBy(*keys)
        .agg(
            *named(
                **{count_as: "sum(size)"},
                sketch=f"theta_union_agg(sketch, {precision})",
            )
        )
    )
