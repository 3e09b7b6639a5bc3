"""Validate the exposure and outcome logs and convert them to the compact schemas used downstream.

Strings are matched exactly, without trimming or case folding, and ids are validated by length only.
Cleaned timestamps are epoch seconds and money is in micros, millionths of the currency unit.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from twoarm.functions.hashing import user_key
from twoarm.functions.literals import is_in, literal
from twoarm.operators.filters import RawFilter, apply_filter

# The source names of the two logs, and the length of an advertising id (a UUID).
EXPOSURE_LOG = "marks_and_spend"
OUTCOME_LOG = "attributions"
LOG_NAMES = (EXPOSURE_LOG, OUTCOME_LOG)
USER_ID_LENGTH = 36

PURCHASE = "purchase"

EXPOSURE_SCHEMA = """audience string, file_day date, ts bigint, user_id string, user_key bigint,
    is_test boolean, campaign_id bigint, cost_micros bigint, event_type string"""
OUTCOME_SCHEMA = """audience string, file_day date, ts bigint, user_id string, user_key bigint,
    revenue_micros bigint, upstream_deduped boolean"""
RAW_MONEY_COLUMNS = {EXPOSURE_LOG: "cost_eur", OUTCOME_LOG: "revenue_eur"}
MONEY_COLUMNS = {EXPOSURE_LOG: "cost_micros", OUTCOME_LOG: "revenue_micros"}

# Predicates on cleaned exposure rows: an enrolment, a paid touch, or a touch that counts as spend.
IS_MARK = "event_type = 'mark'"
IS_TOUCH = "event_type = 'buying_conversion'"
IS_SPEND = f"({IS_TOUCH} AND is_test)"
ARM_NAME = "if(is_test, 'test', 'control')"
# Upgraded daily data retains all rows, including those that reports cannot use.
IS_USABLE = "ts IS NOT NULL AND user_key IS NOT NULL"


def validity_checks(log_name: str, id_length: int = USER_ID_LENGTH) -> dict[str, str]:
    """Map each rejection reason to the predicate a raw row must satisfy, in order of precedence."""
    arm_check = (
        {"bad_arm": "ab_test_group IN ('test', 'control')"}
        if log_name == EXPOSURE_LOG
        else {}
    )
    return {
        **arm_check,
        "bad_user_id": f"length(user_id) = {id_length}",
        "no_time": "ts IS NOT NULL",
    }


def is_valid(log_name: str, id_length: int = USER_ID_LENGTH) -> str:
    """Build a predicate for raw rows that pass every validation check."""
    return " AND ".join(validity_checks(log_name, id_length).values())


def with_validation_result(
    raw: DataFrame, log_name: str, id_length: int = USER_ID_LENGTH
) -> DataFrame:
    """Add ``verdict`` to raw rows: the first check that the row fails, or ``valid``."""
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in validity_checks(log_name, id_length).items()
    )
    return raw.selectExpr("*", f"CASE {when_clauses} ELSE 'valid' END AS verdict")


def filter_by_source_files(
    df: DataFrame,
    audiences: Collection[str] | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Filter to rows from the daily files of the given audiences and days; None means all."""
    for column, allowed_values in (("audience", audiences), ("file_day", days)):
        if allowed_values is not None:
            df = df.filter(is_in(column, allowed_values))
    return df


def clean_exposures(
    raw: DataFrame, keep: RawFilter | None = None, id_length: int = USER_ID_LENGTH
) -> DataFrame:
    """Return the exposure rows with a valid arm, id and timestamp, as ``EXPOSURE_SCHEMA``.

    ``keep`` is an optional custom filter, either a predicate or a DataFrame transformation. It is
    applied to the raw rows before validation.
    """
    return _filter_valid_rows(raw, EXPOSURE_LOG, keep, id_length).selectExpr(
        *_shared_columns(),
        "ab_test_group = 'test' AS is_test",
        "campaign_id",
        "cost_eur AS cost_micros",
        "event_type",
    )


def clean_events(
    raw: DataFrame, keep: RawFilter | None = None, id_length: int = USER_ID_LENGTH
) -> DataFrame:
    """Return app events with a valid id and timestamp: ``OUTCOME_SCHEMA`` plus ``partner_event``.

    ``keep`` works as in ``clean_exposures``. ``upstream_deduped`` indicates that the tracking
    partner has already deduplicated the event; a null or missing flag is treated as false.
    """
    valid_events = _filter_valid_rows(raw, OUTCOME_LOG, keep, id_length)
    dedup_flag = (
        "appsflyer_deduplicated"
        if "appsflyer_deduplicated" in valid_events.columns
        else "false"
    )
    return valid_events.selectExpr(
        *_shared_columns(),
        "partner_event",
        "revenue_eur AS revenue_micros",
        f"{dedup_flag} IS TRUE AS upstream_deduped",
    )


def is_event(name: str) -> str:
    """Build a predicate for app events with exactly this name."""
    return f"partner_event = {literal(name)}"


def filter_revenue_events(events: DataFrame, revenue_event: str) -> DataFrame:
    """Filter cleaned app events to the event type that counts as a conversion."""
    return events.filter(is_event(revenue_event)).drop("partner_event")


def clean_outcomes(
    raw: DataFrame,
    revenue_event: str,
    keep: RawFilter | None = None,
    id_length: int = USER_ID_LENGTH,
) -> DataFrame:
    """Return the valid revenue events as ``OUTCOME_SCHEMA``, regardless of amount."""
    return filter_revenue_events(clean_events(raw, keep, id_length), revenue_event)


def _filter_valid_rows(
    raw: DataFrame, log_name: str, keep: RawFilter | None, id_length: int
) -> DataFrame:
    return apply_filter(raw, keep).filter(is_valid(log_name, id_length))


def _shared_columns() -> list[str]:
    key_expr = f"{user_key('user_id')} AS user_key"
    return ["audience", "file_day", "unix_seconds(ts) AS ts", "user_id", key_expr]
