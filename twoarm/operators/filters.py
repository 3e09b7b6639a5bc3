"""Apply custom filters to raw rows, and fingerprint them so their results can be reused."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame

RawFilter = Column | str | Callable[[DataFrame], DataFrame]

# Plan nodes that depend on more than the serialized plan: external code, other tables or the clock.
_OPAQUE_PLAN_NODE_PATTERN = re.compile(
    "Python|Pandas|Arrow|UD[AT]?F|Reflect|Subquery|Exists$|ListQuery|Current|Now$|LocalTimestamp"
)
_JVM_ID_PATTERN = re.compile(r'"jvmId":"[^"]*"')


@dataclass(frozen=True)
class NamedFilter:
    """A filter identified by ``name``. The caller guarantees the same name keeps the same rows."""

    name: str
    keep: RawFilter

    def __call__(self, raw: DataFrame) -> DataFrame:
        return apply_filter(raw, self.keep)


def apply_filter(raw: DataFrame, row_filter: RawFilter | None) -> DataFrame:
    """Apply a predicate or DataFrame transformation; return all rows if the filter is None."""
    if isinstance(row_filter, Column | str):
        return raw.where(row_filter)
    return raw if row_filter is None else raw.transform(row_filter)


def get_filter_fingerprint(row_filter: RawFilter, empty_df: DataFrame) -> str | None:
    """Return a session-independent fingerprint that is equal only for equivalent filters.

    The fingerprint is the filter's canonicalized plan on ``empty_df``, an empty DataFrame with the
    raw schema. A function is thus identified by its plan, including captured values, not by its
    name or code. Returns None if the filter calls Python, reads another table or the clock, is
    nondeterministic or needs columns missing from ``empty_df``. Use ``NamedFilter`` in those cases.
    """
    if isinstance(row_filter, NamedFilter):
        return f"named {row_filter.name}"
    try:
        filtered_df = apply_filter(empty_df, row_filter)
    except AnalysisException:
        return None
    plan, source_plan = (
        df._jdf.queryExecution().analyzed() for df in (filtered_df, empty_df)
    )
    leaves = plan.collectLeaves()
    if not (plan.deterministic() and leaves.equals(source_plan.collectLeaves())):
        return None
    plan_json = _JVM_ID_PATTERN.sub('"jvmId":""', plan.canonicalized().toJSON())
    node_classes = []
    json.loads(
        plan_json, object_hook=lambda node: node_classes.append(node.get("class", ""))
    )
    return (
        None if any(map(_OPAQUE_PLAN_NODE_PATTERN.search, node_classes)) else plan_json
    )
