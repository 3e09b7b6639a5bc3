"""Expressions for monetary amounts, which are kept as integer micros until they are displayed."""

from twoarm.functions.statistics import to_decimal

MICROS_PER_UNIT = 1_000_000


def micros_to_units(micros: str) -> str:
    """Convert micros to currency units."""
    return f"(double({micros}) / {MICROS_PER_UNIT})"


def sum_micros(micros: str, condition: str = "true") -> str:
    """Sum micros exactly as a decimal, which may exceed the range of a long. Empty input gives 0.

    Whole units and remainders are summed separately as longs, which is several times
    faster than summing decimals.
    """
    units_sum, remainder_sum = (
        f"sum(bigint(({micros}) {operator} {MICROS_PER_UNIT})) FILTER (WHERE {condition})"
        for operator in ("DIV", "%")
    )
    return f"coalesce({to_decimal(units_sum)} * {MICROS_PER_UNIT} + {remainder_sum}, 0)"
