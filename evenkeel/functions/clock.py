"""Dates and durations in the market's time zone, Korea Standard Time (KST, UTC+9).

Everything is computed from the Unix epoch, so results do not depend on the session time zone.
"""

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
KST_OFFSET = 9 * HOUR


def _date(timestamp: str, offset_seconds: int) -> str:
    return f"date_from_unix_date(int(floor((unix_seconds({timestamp}) + {offset_seconds}) / {DAY})))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return _date(timestamp, 0)


def kst_date(timestamp: str) -> str:
    """Return the KST date of a timestamp."""
    return _date(timestamp, KST_OFFSET)


def kst_midnight(date: str) -> str:
    """Return the timestamp at the start of a KST date."""
    return f"timestamp_seconds(unix_date({date}) * {DAY}L - {KST_OFFSET})"


def kst_minute_of_day(timestamp: str) -> str:
    """Return the number of whole minutes since KST midnight."""
    return f"(pmod(unix_seconds({timestamp}) + {KST_OFFSET}, {DAY}) DIV {MINUTE})"


def format_kst(timestamp: str) -> str:
    """Format a timestamp as KST wall-clock time, like ``2025-07-01 09:05``."""
    minute_of_day = kst_minute_of_day(timestamp)
    return (
        f"concat(string({kst_date(timestamp)}), ' ', "
        f"lpad(string({minute_of_day} DIV 60), 2, '0'), ':', lpad(string(pmod({minute_of_day}, 60)), 2, '0'))"
    )


def month_start(date: str) -> str:
    """Return the first day of a date's month."""
    return f"trunc({date}, 'MONTH')"


def add_minutes(timestamp: str, minutes: int) -> str:
    """Add ``minutes`` of elapsed time to a timestamp."""
    return (
        f"timestamp_micros(unix_micros({timestamp}) + {minutes * MINUTE * 1_000_000}L)"
    )


def minutes_between(start: str, end: str) -> str:
    """Return the elapsed minutes from ``start`` to ``end``, truncated toward zero."""
    return f"((unix_micros({end}) - unix_micros({start})) DIV {MINUTE * 1_000_000})"
