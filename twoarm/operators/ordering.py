"""Compute global running aggregates without the single-task bottleneck of a global window."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from twoarm.frames import collect_small, create_local_df, named
from twoarm.scratch import materialize

# The Python function and SQL template that merge two partial results of each aggregate.
_MERGE_FUNCTIONS = {
    "sum": (operator.add, "coalesce({}, 0) + coalesce({}, 0)"),
    "min": (min, "least({}, {})"),
    "max": (max, "greatest({}, {})"),
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative, reverse cumulative or global aggregate of ``value``, depending on ``span``."""

    function: Literal["sum", "min", "max"]
    value: str
    span: Literal["so_far", "onward", "all"] = "so_far"

    @property
    def aggregate(self) -> str:
        return f"{self.function}({self.value})"

    def within_band(self, sort_keys: Sequence[str]) -> str:
        """Return SQL for the partial aggregate within the row's own band."""
        if self.span == "all":
            return "NULL"
        # Spark recomputes a shrinking window frame for every row, so "onward" reverses the sort
        # order and uses an expanding frame instead.
        direction = "DESC" if self.span == "onward" else "ASC"
        order_by = ", ".join(f"{column} {direction}" for column in sort_keys)
        window = f"PARTITION BY band ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
        return f"{self.aggregate} OVER ({window})"

    def carries(self, band_totals: Sequence[Any]) -> list[Any]:
        """Return the offset to merge with each band's partial aggregate, in band order."""
        merge, _ = _MERGE_FUNCTIONS[self.function]

        def merge_null_safe(acc: Any, total: Any) -> Any:
            if acc is None or total is None:
                return total if acc is None else acc
            return merge(acc, total)

        direction = -1 if self.span == "onward" else 1
        *offsets, grand_total = accumulate(
            [None, *band_totals[::direction]], merge_null_safe
        )
        return (
            [grand_total] * len(band_totals)
            if self.span == "all"
            else offsets[::direction]
        )


@dataclass(frozen=True)
class Ordered:
    """A DataFrame range-partitioned on a total order, with the partition ID in ``band``.

    A running aggregate is a window within each band, merged with the totals of the preceding or
    following bands. There is one band per shuffle partition, which bounds the number of totals.
    """

    rows: DataFrame
    order: Sequence[str]

    @classmethod
    def by(cls, df: DataFrame, *sort_keys: str) -> "Ordered":
        """Order ascending by keys that uniquely identify each row; pre-aggregate any duplicates."""
        partitioned = df.repartitionByRange(*sort_keys).selectExpr(
            "*", "spark_partition_id() AS band"
        )
        # Range boundaries are sampled, so materialize to keep them stable across evaluations.
        return cls(materialize(partitioned), sort_keys)

    def with_running(self, **measures: RunningAggregate) -> "Ordered":
        """Add one running aggregate column per measure."""
        window_exprs = {
            f"inner_{name}": m.within_band(self.order) for name, m in measures.items()
        }
        merge_exprs = {
            name: _MERGE_FUNCTIONS[measure.function][1].format(
                f"inner_{name}", f"outer_{name}"
            )
            for name, measure in measures.items()
        }
        joined = self.rows.select("*", *named(**window_exprs)).join(
            self._carries(measures), "band"
        )
        return Ordered(
            joined.select(*self.rows.columns, *named(**merge_exprs)), self.order
        )

    def _carries(self, measures: Mapping[str, RunningAggregate]) -> DataFrame:
        """Build a broadcast lookup table of each measure's offset, with one row per band."""
        aggregates = {
            f"outer_{name}": measure.aggregate for name, measure in measures.items()
        }
        totals = self.rows.groupBy("band").agg(*named(**aggregates))
        band_totals = sorted(collect_small(totals, "bands"))
        offset_columns = (
            measure.carries([row[f"outer_{name}"] for row in band_totals])
            for name, measure in measures.items()
        )
        rows = zip((row.band for row in band_totals), *offset_columns, strict=True)
        return broadcast(
            create_local_df(totals.sparkSession, rows, totals.schema.toDDL())
        )
