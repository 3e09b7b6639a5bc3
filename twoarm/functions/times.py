"""Date arithmetic on epoch seconds, always in UTC regardless of the session time zone."""

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY


def period(epoch_seconds: str, width: int) -> str:
    """Return the index of a timestamp's ``width``-second period, rounding down even before 1970."""
    return f"(({epoch_seconds} - pmod({epoch_seconds}, {width})) DIV {width})"


def utc_date(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return f"date_from_unix_date(int({period(epoch_seconds, DAY)}))"


def week_start(day: str) -> str:
    """Return the Monday of the week containing the given date."""
    return f"date_sub({day}, weekday({day}))"
