"""Strict string parsers that return null instead of raising on malformed input.

Spark's casts are too lenient for unvalidated input: they accept '2025' as a date and '80d' or
'NaN' as a number. Each parser therefore matches the whole string against a regex before casting.
"""

from formcurve.functions.expressions import literal, only_if

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number in ASCII digits, and the parts of an ISO 8601 date-time.
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:0\d|1[0-8])(?::?[0-5]\d)?)"


def full_match(text: str, pattern: str) -> str:
    """Build a predicate that is true if the whole string matches the regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def blank_to_null(text: str) -> str:
    """Trim surrounding whitespace and convert empty strings to null."""
    return f"nullif(btrim({text}, {literal(WHITE_SPACE)}), '')"


def to_double(text: str) -> str:
    """Parse a finite double."""
    value = f"try_cast({text} AS double)"
    return only_if(
        f"{full_match(text, NUMBER_PATTERN)} AND abs({value}) < double('Infinity')",
        value,
    )


def to_int(text: str) -> str:
    """Parse a 32-bit integer, also accepting forms such as '1800.0' or '1.8e3'."""
    value = f"try_cast({text} AS double)"
    return only_if(
        f"{full_match(text, NUMBER_PATTERN)} AND {value} % 1 = 0",
        f"try_cast({value} AS int)",
    )


def to_reading(text: str) -> str:
    """Parse a measurement between 0.001 and 1000 as a decimal to avoid floating-point error.

    Non-zero digits beyond the 30th decimal place collapse to a single trailing 1 (a sticky digit).
    This keeps the value on the same side of every bound and rounding tie at any input precision.
    """
    truncated = rf"regexp_replace({text}, r'(?<=\.\d{{30}})0*+\d+\z', '1')"
    in_range = f"{full_match(text, NUMBER_PATTERN)} AND try_cast({text} AS double) BETWEEN 1e-3 AND 1e3"
    return only_if(in_range, f"try_cast({truncated} AS decimal(38,34))")


def to_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return only_if(full_match(text, DATE), f"try_cast({text} AS date)")


def to_wall_clock(text: str) -> str:
    """Parse an ISO 8601 date-time as local time (``timestamp_ntz``), ignoring any offset."""
    return f"try_cast({_date_time_part(text, 1)} AS timestamp_ntz)"


def to_instant(text: str) -> str:
    """Parse an ISO 8601 date-time as an instant, assuming UTC if it has no offset."""
    return timestamp_at_offset(
        to_wall_clock(text), f"coalesce(nullif({_date_time_part(text, 2)}, ''), 'Z')"
    )


def timestamp_at_offset(local_timestamp: str, offset: str = "'Z'") -> str:
    """Convert a local time at a UTC offset to an instant, regardless of the session time zone."""
    return f"try_cast(concat(cast({local_timestamp} AS string), {offset}) AS timestamp_ltz)"


def _date_time_part(text: str, group: int) -> str:
    return rf"regexp_extract({_to_extended_iso_format(text)}, r'\A({DATE}T{TIME_PATTERN})({UTC_OFFSET_PATTERN}?)\z', {group})"


def _to_extended_iso_format(text: str) -> str:
    """Convert ISO 8601 basic format to extended format, and a decimal comma to a point."""
    basic = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"
    extended = "$1-$2-$3T$4:$5"
    with_seconds = (
        rf"regexp_replace(replace({text}, ',', '.'), r'{basic}(\d\d)', '{extended}:$6')"
    )
    return f"regexp_replace({with_seconds}, r'{basic}(?!:)', '{extended}')"
