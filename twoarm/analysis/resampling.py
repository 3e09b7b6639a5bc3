"""Nonparametric confidence intervals and significance tests for revenue.

Users with the same revenue are exchangeable, so they are aggregated into histogram cells and each
replicate samples a count per cell. The many zero-revenue users then need only a single draw.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from twoarm.frames import (
    broadcast_if_small,
    named,
    shuffle_partitions,
    sum_columns,
    with_summary_columns,
)
from twoarm.functions.money import micros_to_units
from twoarm.operators.conversions import with_conversions
from twoarm.operators.enrolment import get_enrolled_users, get_users_with_spend
from twoarm.operators.metrics import (
    ARM_SIZE_AGGS,
    ARM_CONDITIONS,
    HAS_BOTH_ARMS,
    TOTAL_SPEND_AGG,
    incremental,
    split_aggs_by_arm,
    build_histogram_total_aggs,
)
from twoarm.scratch import materialize

_DRAWS_PER_BLOCK = 1_000_000
_TIE_TOLERANCE = 1e-9

# Maps a block of histogram cells to sampled user counts with shape (replicates, cells).
Sampler = Callable[[np.random.Generator, pd.DataFrame], np.ndarray]


def bootstrap_iroas(
    exposures: DataFrame, outcomes: DataFrame, replicates: int = 500, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap percentile interval for the incremental return on ad spend.

    Users are resampled within each arm using the Poisson bootstrap, which gives each user an
    independent Poisson(1) weight (Hanley and MacGibbon, 2006). Spend is held fixed.
    """

    def sample_poisson(rng: np.random.Generator, cells: pd.DataFrame) -> np.ndarray:
        return rng.poisson(cells["users"], (replicates, len(cells)))

    users = with_conversions(get_users_with_spend(exposures), outcomes)
    histogram = materialize(
        users.groupBy("revenue_micros").agg(*named(**ARM_SIZE_AGGS, **TOTAL_SPEND_AGG))
    )
    arm_cells = histogram.selectExpr(
        "revenue_micros",
        "stack(2, 'test', test_users, 'control', control_users) AS (pool, users)",
    )
    replicate_means = (
        _resample(arm_cells.where("users > 0"), sample_poisson, replicates, seed)
        .selectExpr("*", "pool = 'test' AS is_test")
        .groupBy("replicate")
        .agg(*named(**split_aggs_by_arm(mean="max(try_divide(micros, users))")))
    )
    # A replicate may sample no users from a very small arm; fall back to the arm's observed mean.
    test_mean, control_mean = (
        f"coalesce({arm}_mean, double({arm}_micros) / {arm}_users)"
        for arm in ARM_CONDITIONS
    )
    return (
        with_summary_columns(
            replicate_means,
            histogram.agg(*named(**build_histogram_total_aggs(), **TOTAL_SPEND_AGG)),
        )
        .where(f"{HAS_BOTH_ARMS} AND spend_micros <> 0")
        .selectExpr(
            f"{replicates} AS replicates",
            f"{micros_to_units('spend_micros')} AS ad_spend",
            f"try_divide({incremental('micros')}, double(spend_micros)) AS iroas",
            f"({test_mean} - {control_mean}) * test_users / double(spend_micros) AS value",
        )
        .groupBy("replicates", "ad_spend", "iroas")
        .agg(
            *named(
                std_error="stddev(value)",
                iroas_low="percentile(value, 0.025)",
                iroas_high="percentile(value, 0.975)",
            )
        )
    )


def revenue_randomisation_test(
    exposures: DataFrame, outcomes: DataFrame, replicates: int = 1000, seed: int = 0
) -> DataFrame:
    """Test each audience's difference in revenue per user by randomly reassigning the arms.

    ``p_value`` is the fraction of assignments whose absolute difference is at least the observed
    one. It includes the observed assignment and excludes replicates with an empty arm.
    """

    def sample_binomial(rng: np.random.Generator, cells: pd.DataFrame) -> np.ndarray:
        return rng.binomial(
            cells["users"], cells["control_share"], (replicates, len(cells))
        )

    scope = ["audience"]
    users = with_conversions(
        get_enrolled_users(exposures, scope=scope), outcomes, scope=scope
    )
    histogram = materialize(
        users.groupBy(*named(pool="audience"), "revenue_micros").agg(
            *named(**ARM_SIZE_AGGS)
        )
    )
    observed = broadcast_if_small(
        histogram.groupBy("pool")
        .agg(*named(**build_histogram_total_aggs()))
        .where(HAS_BOTH_ARMS)
        .selectExpr(
            "pool",
            "test_users + control_users AS all_users",
            "double(test_micros + control_micros) AS all_micros",
            "control_users / all_users AS control_share",
            f"{incremental('micros')} / test_users AS gap",
        )
    )
    audience_cells = histogram.join(observed, "pool").selectExpr(
        "pool", "revenue_micros", "test_users + control_users AS users", "control_share"
    )
    replicate_diff = (
        "try_divide(all_micros - micros, all_users - users) - try_divide(micros, users)"
    )
    is_as_extreme = f"abs({replicate_diff}) >= abs(gap) * (1 - {_TIE_TOLERANCE})"
    return (
        _resample(audience_cells, sample_binomial, replicates, seed)
        .join(observed, "pool")
        .groupBy(*named(audience="pool", difference=micros_to_units("gap")))
        .agg(
            *named(
                p_value=f"(1 + count_if({is_as_extreme})) / (1 + count({replicate_diff}))"
            )
        )
    )


def assign_blocks(cells: DataFrame, replicates: int) -> DataFrame:
    """Hash cells into blocks, identified by ``stream``. The block count scales with pool size."""
    num_blocks = f"ceil(count(*) * {replicates} / {_DRAWS_PER_BLOCK})"
    block_counts = materialize(cells.groupBy("pool").agg(*named(blocks=num_blocks)))
    stream_expr = "xxhash64(pool, int(pmod(hash(revenue_micros), blocks))) AS stream"
    return cells.join(broadcast_if_small(block_counts), "pool").selectExpr(
        "*", stream_expr
    )


def _resample(
    cells: DataFrame, sampler: Sampler, replicates: int, seed: int
) -> DataFrame:
    """Return the sampled ``users`` and their revenue in ``micros`` per ``pool`` and ``replicate``.

    Cells are hashed into blocks of bounded size, each with its own random stream, so the result
    is deterministic regardless of partitioning or task retries.
    """

    def sample_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("revenue_micros")
        counts = sampler(
            np.random.default_rng([seed, int(block["stream"].iloc[0]) % 2**64]), block
        )
        return pd.DataFrame(
            {
                "pool": block["pool"].iloc[0],
                "replicate": np.arange(replicates),
                "users": counts.sum(axis=1),
                "micros": counts @ block["revenue_micros"].to_numpy(float),
            }
        )

    return (
        assign_blocks(cells, replicates)
        .repartition(shuffle_partitions(cells), "pool", "stream")
        .groupBy("pool", "stream")
        .applyInPandas(
            sample_block, "pool string, replicate bigint, users bigint, micros double"
        )
        .groupBy("pool", "replicate")
        .agg(*sum_columns("users", "micros"))
    )
