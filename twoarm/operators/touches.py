"""Find the last paid touch before each event using an as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twoarm.frames import named
from twoarm.functions.times import period


def with_last_touch(
    events: DataFrame,
    touches: DataFrame,
    lookback_seconds: int,
    user_col: str = "user_key",
    details: Sequence[str] = (),
) -> DataFrame:
    """Add the latest touch 1 to ``lookback_seconds`` before each event; drop unmatched events.

    ``events`` must be unique by user and second. The output adds ``touch_ts`` and the ``details``
    columns, each of which takes its minimum value across the touches in that second.

    Each event matches at most one touch. Both inputs are unioned and partitioned by user and
    lookback-sized time bucket, with touches also replicated into the next bucket. Touches are
    first deduplicated to one per user and second, so the lookback bounds the size of each window
    partition, even for hot keys.
    """
    time_bucket = period("ts", lookback_seconds)
    touch_fields = ", ".join(
        ["ts AS touch_ts", *(f"min({column}) AS {column}" for column in details)]
    )
    bucketed_touches = (
        touches.groupBy(user_col, "ts")
        .agg(*named(touch=f"struct({touch_fields})"))
        .selectExpr("*", f"explode(array({time_bucket}, {time_bucket} + 1)) AS period")
    )
    timeline = events.selectExpr("*", f"{time_bucket} AS period").unionByName(
        bucketed_touches, allowMissingColumns=True
    )
    window = f"PARTITION BY {user_col}, period ORDER BY ts, touch IS NOT NULL ROWS UNBOUNDED PRECEDING"
    return (
        timeline.selectExpr("*", f"last(touch) IGNORE NULLS OVER ({window}) AS latest")
        .filter(f"touch IS NULL AND ts - latest.touch_ts <= {lookback_seconds}")
        .selectExpr(*events.columns, "latest.*")
    )
