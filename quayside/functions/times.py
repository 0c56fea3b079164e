"""SQL expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_format`` and ``date_trunc`` convert through the session time zone, which shifts timestamps that fall in
a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

import re

ISO_TIME = "yyyy-MM-dd HH:mm:ss"
ISO_DATE = "yyyy-MM-dd"

_FORMAT_FIELD_PATTERN = "yyyy|MM|dd|HH|mm|ss"


def format_time(timestamp: str, fmt: str = ISO_TIME) -> str:
    """Format a timestamp using a pattern of yyyy, MM, dd, HH, mm and ss. Fractional seconds are truncated."""
    return _convert_format(f"CAST({timestamp} AS STRING)", ISO_TIME, fmt)


def parse_time(text: str, fmt: str = ISO_TIME) -> str:
    """Parse a timestamp; null unless the string matches ``fmt`` exactly and is a valid date and time."""
    iso_text = text if fmt == ISO_TIME else _convert_format(text, fmt, ISO_TIME)
    return (
        f"IF({_matches_format(text, fmt)}, try_cast({iso_text} AS TIMESTAMP_NTZ), NULL)"
    )


def parse_date(text: str) -> str:
    """Parse a date; null unless the string matches yyyy-MM-dd exactly and is a valid date."""
    return f"IF({_matches_format(text, ISO_DATE)}, try_cast({text} AS DATE), NULL)"


def truncate_to_day(timestamp: str) -> str:
    """Truncate a timestamp to the start of its day."""
    return f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"


def truncate_to_second(timestamp: str) -> str:
    """Truncate a timestamp to whole seconds."""
    return f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) % 1))"


def subtract_days(timestamp: str, days: str | int) -> str:
    """Subtract days from a timestamp, preserving the time of day; null if the result is out of range."""
    return f"try_subtract({timestamp}, try_make_interval(0, 0, 0, {days}))"


def duration_seconds(start: str, end: str) -> str:
    """Return the duration in whole seconds; null if either input is null or ``end`` is before ``start``."""
    return f"IF({end} >= {start}, CAST({end} - {start} AS BIGINT), NULL)"


def _matches_format(text: str, fmt: str) -> str:
    def field_to_regex(match: re.Match) -> str:
        return "(?!0000)[0-9]{4}" if match[0] == "yyyy" else "[0-9]{2}"

    return rf"{text} RLIKE r'^{re.sub(_FORMAT_FIELD_PATTERN, field_to_regex, re.escape(fmt))}\z'"


def _convert_format(text: str, source_fmt: str, target_fmt: str) -> str:
    parts = [
        (
            f"substr({text}, {source_fmt.index(field) + 1}, {len(field)})"
            if field
            else f"'{separator}'"
        )
        for field, separator in re.findall(f"({_FORMAT_FIELD_PATTERN})|(.)", target_fmt)
    ]
    return f"concat({', '.join(parts)})"
