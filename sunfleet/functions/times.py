"""Expressions for parsing the source files' date and time formats, and for date arithmetic."""

import math
from collections.abc import Callable

from sunfleet.functions.text import parse_dot_decimal

# Epoch for spreadsheet serial dates. Numbers at or above the limit are not treated as dates.
SERIAL_EPOCH = "1899-12-30"
SERIAL_LIMIT = 50_000
_SERIAL_BEFORE_YEAR_ONE = -693_594

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"^\s*({_YEAR}-\d\d-\d\d)"
_DAY_FIRST = rf"^\s*(\d\d?)/(\d\d?)/({_YEAR})\s*\z"
_YEAR_FIRST = rf"^{_YEAR}/\d\d?/\d\d?\z"
_HHMM = r"^([01]\d|2[0-3])[0-5]\d"
_FULL_TIMESTAMP = rf"^{_YEAR}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_sheet_date(text: str) -> str:
    """Parse a workbook date cell: a serial date, an ISO date with optional time, or day/month/year."""
    serial = parse_dot_decimal(text)
    return f"""CASE
        WHEN contains({text}, '-') AND {text} RLIKE r'{_ISO_DAY}'
            THEN try_cast(regexp_extract({text}, r'{_ISO_DAY}') AS DATE)
        WHEN contains({text}, '/') AND {text} RLIKE r'{_DAY_FIRST}'
            THEN try_cast(regexp_replace({text}, r'{_DAY_FIRST}', '$3-$2-$1') AS DATE)
        WHEN {serial} > {_SERIAL_BEFORE_YEAR_ONE} AND try_cast({text} AS DOUBLE) < {SERIAL_LIMIT}
            THEN date_add(DATE '{SERIAL_EPOCH}', int(double({text})))
        END"""


def parse_sheet_hour(text: str) -> str:
    """Parse a workbook hour cell, truncated and taken modulo 24: 24 is midnight of the same day and -1 is 23."""
    return f"pmod(int({parse_dot_decimal(text)} % 24), 24)"


def parse_sheet_timestamp(date_text: str, hour_text: str) -> str:
    return f"CAST({parse_sheet_date(date_text)} AS TIMESTAMP_NTZ) + {parse_sheet_hour(hour_text)} * INTERVAL 1 HOUR"


def parse_station_timestamp(date_text: str, time_text: str) -> str:
    """Parse a reading's ``YYYY/MM/DD`` and ``HHMM`` fields. Times shorter than four characters default to midnight."""
    date = f"CASE WHEN {date_text} RLIKE r'{_YEAR_FIRST}' THEN try_cast(replace({date_text}, '/', '-') AS DATE) END"
    minutes = f"""CASE
        WHEN {time_text} IS NULL OR length({time_text}) < 4 THEN 0
        WHEN {time_text} RLIKE r'{_HHMM}' THEN int(substr({time_text}, 1, 2)) * 60 + int(substr({time_text}, 3, 2))
        END"""
    return f"CAST({date} AS TIMESTAMP_NTZ) + {minutes} * INTERVAL 1 MINUTE"


def parse_full_timestamp(text: str) -> str:
    """Parse a timestamp in strict ``YYYY-MM-DD HH:MM:SS`` format."""
    return f"CASE WHEN {text} RLIKE r'{_FULL_TIMESTAMP}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def month_start(ts: str) -> str:
    return f"trunc(date({ts}), 'month')"


def epoch_micros(ts: str) -> str:
    """Return microseconds since the Unix epoch, independent of the session time zone."""
    return (
        f"(({ts} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND)"
    )


def epoch_hours(ts: str) -> str:
    """Return whole wall-clock hours since the Unix epoch."""
    return f"(unix_date(date({ts})) * 24L + hour({ts}))"


def from_epoch_hours(hours: str) -> str:
    """Convert hours since the Unix epoch to a timestamp. Inverse of `epoch_hours`."""
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({hours}) * INTERVAL 1 HOUR"


def encode_cyclical_hour(ts: str, trig_func: Callable[[float], float]) -> str:
    """Return ``trig_func(2 * pi * hour / 24)`` rounded to 12 decimals, using a 24-entry lookup table."""
    values = ", ".join(
        f"{round(trig_func(2 * math.pi * hour / 24), 12) + 0.0}D" for hour in range(24)
    )
    return f"array({values})[hour({ts})]"
