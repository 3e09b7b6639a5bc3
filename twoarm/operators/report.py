"""Build the lift report: all metrics for the total, each campaign group and each campaign."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from twoarm.frames import Tally, collect_small, create_local_df, named
from twoarm.operators.metrics import DEFAULT_ALPHA, HAS_BOTH_ARMS, compute_lift_metrics
from twoarm.operators.prefilter import bloom_filter_outcomes
from twoarm.operators.segments import SEGMENT_KINDS, Segments, compute_segment_totals
from twoarm.operators.skew import HotKeys
from twoarm.scratch import materialize, scratch_folder
from twoarm.sources.batch_tables import FULL_BATCH, BatchDirectories

logger = logging.getLogger(__name__)

# Per-segment expressions that are summed into the statistics for each family of tests.
_FAMILY_AGG_INPUTS = {
    "hypotheses": "1",
    "lacking": f"int(segment IS NOT NULL AND NOT {HAS_BOTH_ARMS})",
    "seen_users": "seen_users",
    "removed_users": "removed_users",
}


def lift_report(
    exposures: DataFrame,
    outcomes: DataFrame,
    segments: Segments | None = None,
    *,
    use_converters: bool | str = False,
    remove_contaminated: bool | str = True,
    alpha: float | str = DEFAULT_ALPHA,
    scope: Sequence[str] = (),
    hot: HotKeys | None = None,
    prefilter: bool | None = None,
    unmeasured_root: str | None = None,
) -> DataFrame:
    """Compute lift metrics from cleaned exposures and revenue events.

    Returns one row per segment with ``segment_kind``, ``segment``, ``campaign_id``,
    ``hypotheses`` and the 27 metrics. Groups and campaigns are separate families of tests, and
    ``hypotheses`` is the size of the row's family. It counts segments with an empty arm, whose
    metrics are null, plus one for any rows with a null campaign. If the total has an empty arm,
    the report is empty.

    The input logs are read eagerly so that removed users and empty arms can be logged.

    Args:
        use_converters: Test distinct converters even where conversions could be tested.
        remove_contaminated: Drop users marked in both arms, along with their spend. Otherwise
            they are assigned to the arm of their first mark in each segment.
        alpha: Family-wise significance level.
        scope: Columns in both inputs that identify independent reports. The options above may
            be SQL expressions over these columns, so that they can vary by report.
        hot: Precomputed hot user keys of ``outcomes``, if available.
        prefilter: Whether to drop unmarked users' outcomes with a Bloom filter before the
            shuffle. Enabled by default for large inputs. Does not affect the results.
        unmeasured_root: Output directory for the list of segments with an empty arm. Defaults
            to a scratch directory.
    """
    hot = hot or HotKeys.find(outcomes, "user_key")
    prefiltered = bloom_filter_outcomes(outcomes, exposures, wanted=prefilter)
    segments = segments or Segments()
    totals = compute_segment_totals(
        exposures, prefiltered, segments, remove_contaminated, scope, hot
    )
    reportable = _get_reportable_segments(totals, scope, unmeasured_root)
    keys = [*scope, "segment_kind", "segment", "campaign_id", "hypotheses"]
    return compute_lift_metrics(
        reportable, keys, use_converters=use_converters, alpha=alpha
    )


def build_campaign_report(exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the campaign-level rows of ``lift_report``."""
    report = lift_report(exposures, outcomes, Segments(per_campaign=True))
    return report.filter("segment_kind = 'campaign'").drop("segment_kind")


def _get_reportable_segments(
    totals: DataFrame, scope: Sequence[str], unmeasured_root: str | None
) -> DataFrame:
    """Return the segments of every scope whose total has both arms, with their family size."""
    family_keys = [*scope, "segment_kind"]
    totals, family_stats = _materialize_with_family_stats(totals, scope)
    total_stats = [row for row in family_stats if row.segment_kind == "total"]
    _log_totals(total_stats, scope)

    valid_scopes = {row[: len(scope)] for row in total_stats if not row.lacking}
    valid_families = [row for row in family_stats if row[: len(scope)] in valid_scopes]
    # The family statistics were already collected, so they are small enough to broadcast.
    schema = (
        f"{totals.select(*family_keys).schema.toNullable().toDDL()}, hypotheses bigint"
    )
    sizes = create_local_df(
        totals.sparkSession,
        (row[: len(family_keys) + 1] for row in valid_families),
        schema,
    )
    reportable = totals.filter("segment IS NOT NULL").join(
        broadcast(sizes), family_keys
    )
    if num_unmeasured := sum(row.lacking for row in valid_families):
        unmeasured = reportable.filter(f"NOT {HAS_BOTH_ARMS}").select(
            *family_keys, "segment"
        )
        _warn_missing_arms(unmeasured, num_unmeasured, unmeasured_root)
    return reportable


def _materialize_with_family_stats(
    totals: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, list[Row]]:
    """Materialize the totals and collect per-family statistics, in a single pass if unscoped."""
    if scope:
        totals = materialize(totals)
        aggs = named(
            **{name: f"sum({expr})" for name, expr in _FAMILY_AGG_INPUTS.items()}
        )
        family_stats = totals.groupBy(*scope, "segment_kind").agg(*aggs)
        return totals, collect_small(family_stats, "families of tests")

    def build_stats_struct(kind: str) -> str:
        in_family = f"int(segment_kind = '{kind}')"
        aggs = (
            f"sum({in_family} * {expr}) AS {name}"
            for name, expr in _FAMILY_AGG_INPUTS.items()
        )
        return f"struct('{kind}' AS segment_kind, {', '.join(aggs)})"

    tally = Tally(
        totals, **{f"of_{kind}": build_stats_struct(kind) for kind in SEGMENT_KINDS}
    )
    return materialize(tally.rows), [
        row for row in tally.result().values() if row.hypotheses
    ]


def _log_totals(totals: Sequence[Row], scope: Sequence[str]) -> None:
    if not totals:
        logger.warning("The test or the control arm is empty: no report")
    for total in totals:
        scope_label = _format_scope(total, scope)
        logger.info(
            "Removed %d of %d users (%.5f%%) for being marked in both arms%s",
            total.removed_users,
            total.seen_users,
            100 * total.removed_users / total.seen_users,
            scope_label,
        )
        if total.lacking:
            logger.warning(
                "The test or the control arm is empty: no report%s", scope_label
            )


def _warn_missing_arms(segments: DataFrame, count: int, root: str | None) -> None:
    spark = segments.sparkSession
    batch_dirs = BatchDirectories(spark, root or scratch_folder(spark, "unmeasured"))
    path = batch_dirs.save(batch_dirs.last_number() + 1, FULL_BATCH, segments.write)
    logger.warning("%d segments lack an arm and have no metrics: see %s", count, path)


def _format_scope(row: Row, scope: Sequence[str]) -> str:
    return "".join(f" ({column} {row[column]})" for column in scope)
