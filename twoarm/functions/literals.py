"""Render Python values as Spark SQL literals. All caller or data strings must be escaped here."""

import re
from collections.abc import Iterable, Mapping
from datetime import date
from numbers import Integral, Real

Value = str | bool | int | float | date | None

# Quotes terminate a string, backslashes start an escape, and "$" can trigger variable substitution.
_SPECIAL = re.compile(r"['\\$]")


def literal(value: Value) -> str:
    """Render a SQL literal. Integers become longs and floats become doubles, at full precision."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).lower()
        case Integral():
            return f"({value}L)"
        case Real():
            return f"double('{float(value)!r}')"
        case date():
            return f"DATE '{value.year:04d}-{value.month:02d}-{value.day:02d}'"
        case str():
            return "'" + _SPECIAL.sub(lambda m: f"\\u{ord(m[0]):04x}", value) + "'"
    raise TypeError(f"no SQL literal for {value!r}")


def array_literal(values: Iterable[Value], element_type: str) -> str:
    """Render an array literal, cast so that it is typed even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<{element_type}>)"


def is_in(expr: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate on ``expr``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expr} IN ({in_list})" if in_list else "false"


def lookup(expr: str, mapping: Mapping[Value, Value], default: Value = None) -> str:
    """Build a ``CASE`` expression that looks up ``expr`` in ``mapping``, else gives ``default``."""
    keys_by_value = {}
    for key, value in mapping.items():
        keys_by_value.setdefault(value, []).append(key)
    when_clauses = " ".join(
        f"WHEN {is_in(expr, keys)} THEN {literal(value)}"
        for value, keys in keys_by_value.items()
    )
    return (
        f"CASE {when_clauses} ELSE {literal(default)} END"
        if when_clauses
        else literal(default)
    )
