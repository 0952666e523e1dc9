"""SQL expressions for dates and timestamps. All use UTC, regardless of the session time zone."""

from tillwise.functions.sql import literal

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_LOCAL = rf"\A{_DATE}[T ]{_TIME}(\.[0-9]+)?"
_ISO_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"

# Spreadsheet date serials, in seconds, for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_FIRST_SERIAL_SECOND = -693_593 * 86_400
_LAST_SERIAL_SECOND = 2_958_466 * 86_400 - 1


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'MONTH')"


def parse_sale_timestamp(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as UTC, returning null if it is invalid."""
    pattern = literal(rf"\A{_DATE} {_TIME}\z")
    return f"IF({text} RLIKE {pattern}, try_cast(concat({text}, 'Z') AS timestamp_ltz), NULL)"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    tz_regex = literal(rf"{_ISO_LOCAL}{_ISO_ZONE}\z")
    ntz_regex = literal(rf"{_ISO_LOCAL}\z")
    return f"""try_cast(
        CASE WHEN {text} RLIKE {tz_regex} THEN {text}
             WHEN {text} RLIKE {ntz_regex} THEN concat({text}, 'Z') END AS timestamp_ltz)"""


def format_timestamp_ntz(timestamp: str) -> str:
    """Format a TIMESTAMP_NTZ as ``yyyy-MM-dd HH:mm:ss``."""
    return f"substring_index(string({timestamp}), '.', 1)"


def from_date_serial(days: str) -> str:
    """Convert days since 1899-12-30 to TIMESTAMP_NTZ (nearest second), or null if out of range."""
    seconds = f"floor({days} * 86400 + 0.5D)"
    return f"""IF(
        {seconds} BETWEEN {_FIRST_SERIAL_SECOND} AND {_LAST_SERIAL_SECOND},
        TIMESTAMP_NTZ '1899-12-30 00:00:00' + INTERVAL '1' SECOND * {seconds},
        NULL)"""
