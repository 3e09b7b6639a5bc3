"""Assign devices to test or control with a reproducible salted hash.

A device's score lies between 0 and 1 and depends only on its id and the salt. It is in control
if the score is at most the control share, so raising the share never moves a device into test,
while a new salt re-randomizes all devices. Ids are hashed as is, regardless of length or case.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame

from twoarm.frames import broadcast_if_small, named
from twoarm.functions.hashing import (
    xxh32_update_digest,
    xxh32_update_salt,
    digest_as_longs,
    finalize_score,
)
from twoarm.functions.literals import literal
from twoarm.functions.times import DAY
from twoarm.scratch import materialize

logger = logging.getLogger(__name__)

_EPOCH = date(1970, 1, 1)
_NANOS_PER_DAY = DAY * 10**9
_SALT_RANGE = 2**64


def resolve_salt(reshuffle_date: date | None = None, salt: int | None = None) -> int:
    """Return the explicit salt, or the reshuffle date's UTC midnight in epoch nanoseconds."""
    if (reshuffle_date is None) == (salt is None):
        raise ValueError("give exactly one of reshuffle_date and salt")
    if salt is None:
        salt = (reshuffle_date.toordinal() - _EPOCH.toordinal()) * _NANOS_PER_DAY
    if not 0 <= salt < _SALT_RANGE:
        raise ValueError(f"the salt must fit 8 unsigned bytes, which {salt} does not")
    return salt


def assign_arms(
    devices: DataFrame,
    control_share: float,
    reshuffle_date: date | None = None,
    salt: int | None = None,
    id_column: str = "user_id",
) -> DataFrame:
    """Add ``score`` and ``arm`` to every row, without a shuffle. Both are null for a null id."""
    if not 0 <= control_share <= 1:
        raise ValueError(
            f"the control share must lie between 0 and 1, not {control_share}"
        )
    signed_salt = (resolve_salt(reshuffle_date, salt) + 2**63) % _SALT_RANGE - 2**63
    return with_id_state(devices, id_column).selectExpr(
        "* EXCEPT (id_state)",
        f"{salted_score_expr(literal(signed_salt))} AS score",
        f"{arm_expr('score', literal(control_share))} AS arm",
    )


def with_id_state(devices: DataFrame, id_column: str = "user_id") -> DataFrame:
    """Add ``id_state``, the expensive part of the hash, so that scoring with any salt is cheap."""
    digest_parts = dict(
        zip(("_first", "_second", "_last"), digest_as_longs("_digest"), strict=True)
    )
    # Exploding a one-element array acts as an optimizer barrier. A plain column would be inlined
    # into downstream filters, recomputing the SHA-1 for each of its many references.
    return (
        devices.selectExpr("*", f"sha1(`{id_column}`) AS _digest")
        .select("*", *named(**digest_parts))
        .selectExpr(
            "*", f"explode(array({xxh32_update_digest(*digest_parts)})) AS id_state"
        )
        .drop("_digest", *digest_parts)
    )


def salted_score_expr(salt: str) -> str:
    """Build the score expression for ``id_state``; ``salt`` is a long with the salt's 64 bits."""
    return finalize_score(xxh32_update_salt("id_state", salt))


def arm_expr(score: str, control_share: str) -> str:
    """Build an expression that maps a score to its arm name, or to null for a null score."""
    return f"CASE {score} <= {control_share} WHEN true THEN 'control' WHEN false THEN 'test' END"


def validate_settings(settings: DataFrame) -> DataFrame:
    """Add each setting's ``effective_salt`` and its validation error, if any, as ``problem``."""
    return settings.selectExpr(
        "*",
        f"""coalesce(CAST(salt AS decimal(38, 0)),
                     CAST(unix_date(reshuffle_date) AS decimal(10, 0)) * {_NANOS_PER_DAY})
            AS effective_salt""",
        f"""CASE WHEN control_share IS NULL THEN 'no control share'
                 WHEN control_share NOT BETWEEN 0 AND 1 THEN 'control share outside 0 to 1'
                 WHEN effective_salt IS NULL THEN 'neither a reshuffle date nor a salt'
                 WHEN salt IS NOT NULL AND reshuffle_date IS NOT NULL
                     THEN 'both a reshuffle date and a salt'
                 WHEN effective_salt NOT BETWEEN 0 AND {_SALT_RANGE - 1}
                     THEN 'salt does not fit 8 unsigned bytes'
            END AS problem""",
    )


def filter_valid_settings(settings: DataFrame) -> DataFrame:
    """Return the valid settings with ``salt`` resolved to a long, and log the invalid ones."""
    validated = validate_settings(settings)
    for invalid in validated.filter("problem IS NOT NULL").toLocalIterator():
        logger.warning(
            "Refused setting %d of %r: %s",
            invalid.setting_id,
            invalid.audience,
            invalid.problem,
        )
    signed_salt = (
        f"bigint(effective_salt - if(effective_salt < {2**63}, 0, {_SALT_RANGE}))"
    )
    return validated.filter("problem IS NULL").selectExpr(
        "setting_id",
        "audience",
        "valid_from",
        "control_share",
        f"{signed_salt} AS salt",
    )


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Return the distinct non-null ids per audience, with their ``id_state``."""
    member_ids = members.filter("user_id IS NOT NULL").selectExpr("audience", "user_id")
    return with_id_state(member_ids.distinct())


def assign_by_setting(members: DataFrame, settings: DataFrame) -> DataFrame:
    """Assign each audience's distinct members to an arm under each of its valid settings."""
    joined = deduplicate_members(members).join(
        broadcast_if_small(filter_valid_settings(settings)), "audience"
    )
    return joined.selectExpr(
        "setting_id",
        "audience",
        "user_id",
        f"{salted_score_expr('salt')} AS score",
        f"{arm_expr('score', 'control_share')} AS arm",
    )


def suppressed_devices(
    members: DataFrame, settings: DataFrame, as_of: date
) -> DataFrame:
    """Return each audience's test members that are in another audience's control arm on ``as_of``.

    Showing them ads would contaminate that holdout. Each audience uses its latest valid setting
    effective on or before ``as_of``. ``control_audiences`` counts the audiences that hold the
    device out, and ``held_out_by`` is the first of them by name.
    """
    started_settings = filter_valid_settings(settings).filter(
        f"valid_from <= {literal(as_of)}"
    )
    latest_agg = named(
        latest="max(struct(valid_from, setting_id, control_share, salt))"
    )
    active_settings = (
        started_settings.groupBy("audience")
        .agg(*latest_agg)
        .select("audience", "latest.*")
    )
    is_test = f"{salted_score_expr('salt')} > control_share AS is_test"
    joined = deduplicate_members(members).join(
        broadcast_if_small(active_settings), "audience"
    )
    assignments = materialize(joined.selectExpr("audience", "user_id", is_test))
    holdout_aggs = named(control_audiences="count(*)", held_out_by="min(audience)")
    held_out = assignments.filter("NOT is_test").groupBy("user_id").agg(*holdout_aggs)
    suppressed = assignments.filter("is_test").join(held_out, "user_id")
    return suppressed.select("audience", "user_id", "control_audiences", "held_out_by")
