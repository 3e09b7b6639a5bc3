"""Compare metrics reported from each file's first delivery with those from its latest delivery."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from twoarm.frames import run_in_parallel, create_local_df, named
from twoarm.functions.literals import array_literal
from twoarm.operators.cleaning import (
    EXPOSURE_LOG,
    LOG_NAMES,
    clean_exposures,
    clean_outcomes,
)
from twoarm.operators.metrics import METRICS
from twoarm.operators.report import lift_report
from twoarm.scratch import materialize, scratch_folder
from twoarm.sources.daily_files import FILE_KEYS, RawLogs
from twoarm.sources.deliveries import DeliveryArchive
from twoarm.sources.exports import unpivot_metrics

_SIDES = ("reported", "restated")
# Sides that a delivery contributes to, keyed by whether it is the day's only, first or last one.
_SIDES_BY_DELIVERY = {"only": _SIDES, "first": _SIDES[:1], "last": _SIDES[1:]}


def compute_restatement(archive: DeliveryArchive, revenue_event: str) -> DataFrame:
    """Compare each overall metric between the first and the latest deliveries.

    Always returns one row per metric, with ``reported``, ``restated`` and their ``difference``.
    """
    reports = lift_report(
        *_parse_logs_by_side(archive, revenue_event), scope=["side"], prefilter=False
    )
    metric_values = unpivot_metrics(reports, keys=["side"])
    metric_names = create_local_df(
        metric_values.sparkSession, ([metric] for metric in METRICS), "metric string"
    )
    pivot_exprs = {
        side: f"max(metric_value) FILTER (WHERE side = '{side}')" for side in _SIDES
    }
    return (
        metric_values.unionByName(metric_names, allowMissingColumns=True)
        .groupBy("metric")
        .agg(*named(**pivot_exprs))
        .selectExpr("*", "restated - reported AS difference")
    )


def _parse_logs_by_side(
    archive: DeliveryArchive, revenue_event: str
) -> tuple[DataFrame, DataFrame]:
    """Return exposures and outcomes with a ``side`` column.

    A file with a single delivery is parsed once and used for both sides.
    """
    spark = archive.files.sparkSession
    first_deliveries = archive.earliest().withColumnRenamed("version", "first")
    version_map = (
        "if(first = version, map('only', first), map('first', first, 'last', version))"
    )
    versions_df = first_deliveries.join(archive.latest(), FILE_KEYS)
    files = materialize(
        versions_df.selectExpr(
            *FILE_KEYS, f"explode({version_map}) AS (folder, version)"
        )
    )
    staging_root = scratch_folder(spark, "files")
    archive.lay_out(files, staging_root)

    def read_and_clean(source: tuple[str, str]) -> DataFrame:
        log_name, folder = source
        raw_df = RawLogs(spark, f"{staging_root}/{folder}").read(
            log_name, files.filter(f"folder = '{folder}'")
        )
        side_expr = (
            f"explode({array_literal(_SIDES_BY_DELIVERY[folder], 'string')}) AS side"
        )
        if log_name == EXPOSURE_LOG:
            return clean_exposures(raw_df).selectExpr("*", side_expr)
        revenue_df = clean_outcomes(raw_df, revenue_event)
        return revenue_df.selectExpr("user_key", "ts", "revenue_micros", side_expr)

    cleaned_dfs = run_in_parallel(
        spark, read_and_clean, product(LOG_NAMES, _SIDES_BY_DELIVERY)
    )
    exposure_dfs = cleaned_dfs[: len(_SIDES_BY_DELIVERY)]
    outcome_dfs = cleaned_dfs[len(_SIDES_BY_DELIVERY) :]
    # Materialize the outcomes: the report samples them before joining, and parsing is expensive.
    return reduce(DataFrame.union, exposure_dfs), materialize(
        reduce(DataFrame.union, outcome_dfs)
    )
