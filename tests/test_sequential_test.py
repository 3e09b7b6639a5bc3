import numpy as np

from tests.support import day
from twoarm.analysis.history import sequential_test
from twoarm.frames import create_local_df
from twoarm.operators.metrics import ARM_CONDITIONS

COUNT_COLUMNS = [
    f"{arm}_{metric}"
    for metric in ("users", "conversions", "converters")
    for arm in ARM_CONDITIONS
]
SCHEMA = ", ".join(
    ["as_of_day date", *(f"{column} bigint" for column in COUNT_COLUMNS)]
)


def simulate_sequential_test(spark, seed, test_share, days=200, users_per_day=500):
    """Run the sequential test on a simulated experiment with a 20% control conversion rate."""
    daily_converters = np.random.default_rng(seed).binomial(
        users_per_day, [test_share, 0.2], (days, 2)
    )
    rows = (
        (day(day_number), *[day_number * users_per_day] * 2, *converters, *converters)
        for day_number, converters in enumerate(
            daily_converters.cumsum(axis=0).tolist(), 1
        )
    )
    return (
        sequential_test(create_local_df(spark, rows, SCHEMA))
        .toPandas()
        .sort_values("as_of_day")
    )


def test_daily_peeking_inflates_false_positives_for_fixed_horizon_test_only(spark):
    trials = [
        simulate_sequential_test(spark, seed, test_share=0.2) for seed in range(20)
    ]
    assert (
        sum((daily_results.single_look_p < 0.05).any() for daily_results in trials) >= 5
    )
    assert sum(daily_results.may_stop.any() for daily_results in trials) <= 2


def test_true_effect_allows_early_stopping_and_p_value_never_increases(spark):
    daily_results = simulate_sequential_test(spark, seed=0, test_share=0.22)
    assert daily_results.may_stop.sum() > 150
    assert daily_results.always_valid_p.is_monotonic_decreasing
