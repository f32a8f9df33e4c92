"""UTC calendar arithmetic that does not depend on the session's time zone."""

from cardsieve.functions.numbers import floor_div

HOUR_SECONDS = 3600
UTC_NOW = "convert_timezone('UTC', localtimestamp())"
_DAY_SECONDS = 24 * HOUR_SECONDS
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Epoch seconds for the years 1 to 9999; values outside this range have no valid date.
_VALID_EPOCH_RANGE = "BETWEEN -62135596800 AND 253402300799"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def utc_date(seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    days = floor_div(seconds, _DAY_SECONDS)
    return f"CASE WHEN {seconds} {_VALID_EPOCH_RANGE} THEN date_from_unix_date(int({days})) END"


def utc_month(seconds: str) -> str:
    """Convert epoch seconds to the first day of the UTC month."""
    return f"trunc({utc_date(seconds)}, 'month')"


def format_utc(seconds: str) -> str:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    timestamp = f"{_EPOCH} + {seconds} * INTERVAL '1' SECOND"
    return f"CASE WHEN {seconds} {_VALID_EPOCH_RANGE} THEN string({timestamp}) END"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a UTC ``TIMESTAMP_NTZ``."""
    return f"{_EPOCH} + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"


def hour_start(seconds: str) -> str:
    """Truncate epoch seconds to the start of the hour."""
    return f"try_subtract({seconds}, pmod({seconds}, {HOUR_SECONDS}))"


def week_start(timestamp: str) -> str:
    """Truncate a ``TIMESTAMP_NTZ`` to the Monday of its week."""
    return f"trunc(date({timestamp}), 'week')"


def epoch_seconds(timestamp: str) -> str:
    """Convert a UTC ``TIMESTAMP_NTZ`` to exact decimal epoch seconds."""
    return f"CAST({timestamp} - {_EPOCH} AS decimal(20, 6))"


def parse_timestamp_date(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp and return its date, or null if invalid."""
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN date(try_cast({text} AS timestamp_ntz)) END"
