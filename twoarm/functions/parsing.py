"""SQL expressions that parse log text into typed values. Malformed input yields null, not an error.

Values are checked against a regex first because a plain cast also accepts padding, bare years and
fractions.
"""

from twoarm.functions.literals import literal

ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
WHOLE_NUMBER = r"^[+-]?\d+(\.0+)?\z"

# CSV field grammar. Possessive quantifiers avoid backtracking and stack overflows on long input. A
# backslash escapes the next character anywhere. Inside quotes, a doubled quote is a literal quote,
# and commas and line breaks are part of the value.
_OPEN_QUOTE = r'"(?:[^"\\]++|\\.|"")*+'
_FIELD = rf'{_OPEN_QUOTE}"|(?!")(?:[^,\\]++|\\.)*+'
_LEADING_FIELDS = f"(?s)^(?:(?:{_FIELD}),)*+"

_MONTH_NAMES = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
# Date patterns for the non-ISO 8601 formats, followed by the time-of-day pattern they share.
_DATE_PATTERNS = {
    "year_first": r"(?<year>\d{4})[/.](?<month>\d\d?)[/.](?<day>\d\d?)",
    "month_first": r"(?<month>\d\d?)[/.-](?<day>\d\d?)[/.-](?<year>\d{4})",
    "day_first": r"(?<day>\d\d?)[/.-](?<month>\d\d?)[/.-](?<year>\d{4})",
    "month_name": r"(?<month>[A-Z][a-z]{2})[a-z]* (?<day>\d\d?), (?<year>\d{4})",
}
_TIME_OF_DAY_PATTERN = (
    r"(?<hour>\d\d?):(?<minute>\d\d)(:(?<second>[0-5]\d)(\.\d+)?)?( (?<half>[AP]M))?"
)
TIME_FORMATS = ("iso", *_DATE_PATTERNS)


def is_valid_record(text: str) -> str:
    """Check that the text is a well-formed CSV record with no unterminated quote or escape."""
    return rf"({_has_no_quotes_or_escapes(text)} OR ({text}) RLIKE r'{_LEADING_FIELDS}(?:{_FIELD})\z')"


def ends_in_quotes(text: str) -> str:
    """Check whether otherwise well-formed text ends inside an unterminated quoted field."""
    return rf"""(contains({text}, '"') AND ({text}) RLIKE r'{_LEADING_FIELDS}{_OPEN_QUOTE}\z')"""


def ends_in_escape(text: str) -> str:
    """Check whether the text ends with an unescaped backslash."""
    backslash_count = rf"length({text}) - length(trim(TRAILING '\\' FROM {text}))"
    return rf"(endswith({text}, '\\') AND ({backslash_count}) % 2 = 1)"


def field_count(text: str) -> str:
    """Count the fields in a CSV record, or return null if the record is malformed."""
    comma_count = f"octet_length({text}) - octet_length(replace({text}, ','))"
    return f"""CASE WHEN {_has_no_quotes_or_escapes(text)} THEN {comma_count} + 1
        WHEN {is_valid_record(text)} THEN regexp_count({text} || ',', r'(?s)({_FIELD}),') END"""


def split_record(record: str) -> str:
    """Split a record into fields up to the first malformed one, preserving quotes and escapes."""
    fields = rf"regexp_extract_all({record} || ',', r'(?s)\G({_FIELD}),')"
    return f"if({_has_no_quotes_or_escapes(record)}, split({record}, ','), {fields})"


def is_fully_split(record: str, fields: str) -> str:
    """Evaluate ``is_valid_record`` for a non-empty record by reusing its ``split_record`` output."""
    return f"octet_length(concat_ws(',', {fields})) = octet_length({record})"


def unquote_field(field: str) -> str:
    """Unquote and unescape a CSV field, or return null if it is empty."""
    inner_text = f"substr({field}, 2, length({field}) - 2)"
    return rf"""CASE WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN regexp_replace({inner_text}, r'(?s)[\\"](.)', '$1')
        WHEN contains({field}, '\\') THEN regexp_replace({field}, r'(?s)\\(.)', '$1')
        ELSE {field} END"""


def parse_time(text: str) -> str:
    """Parse an ISO 8601 timestamp with ``T`` or a space and optional seconds, defaulting to UTC."""
    default_seconds = f"if(substr({text}, 17, 1) = ':', '', ':00')"
    default_zone = (
        f"if(trim(LEADING ':.0123456789' FROM substr({text}, 17)) = '', 'Z', '')"
    )
    normalized = f"concat(left({text}, 16), {default_seconds}, substr({text}, 17), {default_zone})"
    return f"CASE WHEN {text} RLIKE r'{ISO_TIME}' THEN try_cast({normalized} AS timestamp_ltz) END"


def parse_time_as(text: str, time_format: str) -> str:
    """Parse a timestamp in one of the ``TIME_FORMATS``.

    Formats other than ``iso`` are interpreted as UTC and truncated to whole seconds.
    """
    if time_format == "iso":
        return parse_time(text)
    pattern = rf"r'^{_DATE_PATTERNS[time_format]},? {_TIME_OF_DAY_PATTERN}\z'"
    replacement = literal(
        "${year} ${month} ${day} ${hour} ${minute} 0${second} ${half}"
    )
    month = (
        f"find_in_set(p[1], '{_MONTH_NAMES}')"
        if time_format == "month_name"
        else "int(p[1])"
    )
    hour = """CASE WHEN p[6] = '' THEN int(p[3])
        WHEN int(p[3]) BETWEEN 1 AND 12 THEN int(p[3]) % 12 + if(p[6] = 'PM', 12, 0) END"""
    timestamp_args = f"int(p[0]), {month}, int(p[2]), {hour}, int(p[4]), int(p[5])"
    tokens = f"array(split(regexp_replace({text}, {pattern}, {replacement}), ' '))"
    timestamp = (
        f"transform({tokens}, p -> try_make_timestamp_ltz({timestamp_args}, 'UTC'))[0]"
    )
    return f"CASE WHEN {text} RLIKE {pattern} THEN {timestamp} END"


def parse_day(digits: str) -> str:
    """Parse a date in ``YYYYMMDD`` format."""
    return f"try_cast(regexp_replace({digits}, '^(....)(..)(..)', '$1-$2-$3') AS date)"


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer, allowing the trailing ``.0`` that spreadsheet-style writers add."""
    digits = f"substring_index({text}, '.', 1)"
    return f"CASE WHEN {text} RLIKE r'{WHOLE_NUMBER}' THEN try_cast({digits} AS bigint) END"


def parse_flag(text: str) -> str:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _has_no_quotes_or_escapes(text: str) -> str:
    return rf"""(NOT contains({text}, '"') AND NOT contains({text}, '\\'))"""
