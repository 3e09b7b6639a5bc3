"""Compute the 27 lift report metrics, from per-user aggregation to significance testing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twoarm.frames import named
from twoarm.functions.money import micros_to_units, sum_micros
from twoarm.functions.statistics import (
    chi2_tail,
    cross_difference,
    to_decimal,
    pearson_chi2,
)

DEFAULT_ALPHA = 0.05
ARM_CONDITIONS = {"test": "is_test", "control": "NOT is_test"}
HAS_BOTH_ARMS = "(test_users > 0 AND control_users > 0)"

# Report columns in output order, mapped to their row labels in exported files.
METRIC_LABELS = {
    "ad_spend": "ad spend",
    "total_revenue": "total revenue",
    "test_users": "test group size",
    "test_conversions": "test conversions",
    "test_converters": "test converters",
    "test_revenue": "test revenue",
    "control_users": "control group size",
    "control_conversions": "control conversions",
    "control_converters": "control_converters",
    "control_revenue": "control revenue",
    "arm_ratio": "ratio test/control",
    "scaled_control_conversions": "control conversions (scaled)",
    "scaled_control_revenue": "control revenue (scaled)",
    "incremental_conversions": "incremental conversions",
    "incremental_converters": "incremental converters",
    "incremental_revenue": "incremental revenue",
    "test_revenue_per_conversion": "rev/conversions test",
    "control_revenue_per_conversion": "rev/conversions control",
    "test_cvr": "test CVR",
    "control_cvr": "control CVR",
    "cvr_lift": "CVR Uplift",
    "iroas": "iROAS",
    "cost_per_incremental_converter": "cost per incr. converter",
    "icpa": "iCPA",
    "chi2": "chi^2",
    "p_value": "p-value",
    "significant": "significant",
}
METRICS = tuple(METRIC_LABELS)
ARM_COUNTS = ("test_users", "control_users", "test_conversions", "control_conversions")
INCREMENTAL_METRICS = ("incremental_conversions", "incremental_revenue")
HEADLINE_METRICS = (
    *ARM_COUNTS,
    "ad_spend",
    *INCREMENTAL_METRICS,
    "cvr_lift",
    "iroas",
    "p_value",
)

_METRIC_TYPES = {
    **dict.fromkeys(METRICS, "double"),
    **dict.fromkeys((*ARM_COUNTS, "test_converters", "control_converters"), "bigint"),
    "significant": "boolean",
}
METRICS_SCHEMA = ", ".join(
    f"{metric} {dtype}" for metric, dtype in _METRIC_TYPES.items()
)


def split_aggs_by_arm(**aggregates: str) -> dict[str, str]:
    """Build filtered ``test_`` and ``control_`` variants of each aggregate function call."""
    return {
        f"{arm}_{name}": f"{aggregate} FILTER (WHERE {condition})"
        for arm, condition in ARM_CONDITIONS.items()
        for name, aggregate in aggregates.items()
    }


def sum_by_arm(**exprs: str) -> dict[str, str]:
    """Build per-arm sums of each expression, defaulting to 0 for an empty arm."""
    sums = split_aggs_by_arm(**{name: f"sum({expr})" for name, expr in exprs.items()})
    return {name: f"coalesce({sum_expr}, 0)" for name, sum_expr in sums.items()}


def sum_micros_by_arm(amount: str = "revenue_micros") -> dict[str, str]:
    """Build the ``test_micros`` and ``control_micros`` aggregate expressions."""
    return {
        f"{arm}_micros": sum_micros(amount, in_arm)
        for arm, in_arm in ARM_CONDITIONS.items()
    }


def build_histogram_total_aggs(amount: str = "revenue_micros") -> dict[str, str]:
    """Build per-arm user and micros aggregates over a histogram of user counts by amount."""
    aggs = {}
    for arm in ARM_CONDITIONS:
        aggs[f"{arm}_micros"] = f"sum({to_decimal(amount)} * {arm}_users)"
        aggs[f"{arm}_users"] = f"sum({arm}_users)"
    return aggs


ARM_SIZE_AGGS = split_aggs_by_arm(users="count(*)")
ARM_OUTCOME_AGGS = {
    **sum_by_arm(conversions="conversions", converters="int(conversions > 0)"),
    **sum_micros_by_arm(),
}
TOTAL_SPEND_AGG = {"spend_micros": sum_micros("spend_micros")}
TOTAL_COLUMNS = (*ARM_SIZE_AGGS, *ARM_OUTCOME_AGGS, *TOTAL_SPEND_AGG)
TOTALS_SCHEMA = ", ".join(
    f"{name} {'decimal(38, 0)' if name.endswith('micros') else 'bigint'}"
    for name in TOTAL_COLUMNS
)


def compute_arm_totals(
    users: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Aggregate per-user rows into ``TOTAL_COLUMNS``, grouped by the ``by`` columns.

    Spend is 0 if the input has no spend column. ``extra_aggs`` adds or overrides aggregates.
    """
    spend_agg = (
        TOTAL_SPEND_AGG if "spend_micros" in users.columns else {"spend_micros": "0"}
    )
    return users.groupBy(*by).agg(
        *named(**ARM_SIZE_AGGS | ARM_OUTCOME_AGGS | spend_agg | extra_aggs)
    )


def scaled_mean_difference(metric: str) -> str:
    """Return SQL for the test mean minus the control mean, times both arm sizes to stay exact."""
    return cross_difference(
        f"test_{metric}", "test_users", f"control_{metric}", "control_users"
    )


def incremental(metric: str) -> str:
    """Return SQL for the test total minus the control total scaled to the test arm's size.

    The result is null if either arm is empty.
    """
    return (
        f"if({HAS_BOTH_ARMS}, {scaled_mean_difference(metric)} / control_users, NULL)"
    )


INCREMENTAL_COLUMNS = (
    f"{incremental('conversions')} AS incremental_conversions",
    f"{micros_to_units(incremental('micros'))} AS incremental_revenue",
)


def with_p_value(totals: DataFrame, use_converters: bool | str = False) -> DataFrame:
    """Add ``chi2`` and ``p_value`` for the difference between the arms' success rates.

    Successes are conversions by default. Both arms use converters instead if ``use_converters``
    is true or either arm has more conversions than users. ``on_converters`` flags those rows.
    """
    exceeds_users = (
        "test_conversions > test_users OR control_conversions > control_users"
    )
    test, control = (
        f"if(on_converters, {arm}_converters, {arm}_conversions)"
        for arm in ARM_CONDITIONS
    )
    return totals.selectExpr(
        "*",
        f"({use_converters}) OR {exceeds_users} AS on_converters",
        f"{pearson_chi2(test, 'test_users', control, 'control_users')} AS chi2",
    ).selectExpr("*", f"{chi2_tail('chi2')} AS p_value")


def compute_lift_metrics(
    totals: DataFrame,
    keys: Sequence[str] = (),
    metrics: Sequence[str] = METRICS,
    use_converters: bool | str = False,
    alpha: float | str = DEFAULT_ALPHA,
) -> DataFrame:
    """Return ``keys`` and the selected ``metrics`` for each row of arm totals.

    Metrics are null if either arm is empty, as are ratios with a zero denominator. If ``keys``
    includes ``hypotheses``, ``alpha`` is divided by it (Bonferroni correction); ``p_value`` is
    never adjusted. ``use_converters`` and ``alpha`` may be SQL expressions evaluated per row.
    """
    exprs = _build_metric_expressions(
        f"double({alpha}) / {'hypotheses' if 'hypotheses' in keys else 1}"
    )
    metric_columns = (
        f"if({HAS_BOTH_ARMS}, {exprs[name]}, NULL) AS {name}" for name in metrics
    )
    return with_p_value(totals, use_converters).selectExpr(*keys, *metric_columns)


def _build_metric_expressions(significance_level: str) -> dict[str, str]:
    spend = micros_to_units("spend_micros")
    ratio = "(test_users / control_users)"
    incr_conversions = incremental("conversions")
    incr_converters = incremental("converters")
    incr_revenue = micros_to_units(incremental("micros"))
    exprs = {
        "ad_spend": spend,
        "total_revenue": micros_to_units("test_micros + control_micros"),
        "arm_ratio": ratio,
        "scaled_control_conversions": f"control_conversions * {ratio}",
        "scaled_control_revenue": f"{micros_to_units('control_micros')} * {ratio}",
        "incremental_conversions": incr_conversions,
        "incremental_converters": incr_converters,
        "incremental_revenue": incr_revenue,
        "cvr_lift": f"coalesce(try_divide({incr_conversions}, control_conversions * {ratio}), 0D)",
        "iroas": f"try_divide({incr_revenue}, {spend})",
        "cost_per_incremental_converter": f"try_divide({spend}, {incr_converters})",
        "icpa": f"try_divide({spend}, {incr_conversions})",
        "chi2": "chi2",
        "p_value": "p_value",
        "significant": f"p_value < {significance_level}",
    }
    for arm in ARM_CONDITIONS:
        users = f"{arm}_users"
        conversions = f"{arm}_conversions"
        converters = f"{arm}_converters"
        revenue = micros_to_units(f"{arm}_micros")
        exprs |= {
            users: users,
            conversions: conversions,
            converters: converters,
            f"{arm}_revenue": revenue,
            f"{arm}_revenue_per_conversion": f"coalesce(try_divide({revenue}, {conversions}), 0D)",
            f"{arm}_cvr": f"{conversions} / {users}",
        }
    return exprs
