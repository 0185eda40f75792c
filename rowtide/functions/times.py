"""Convert UTC times between epoch microseconds, ``timestamp_ntz`` values and strings.

Only operations that ignore the session's time zone are used; ``date_format`` and ``timestampdiff`` would
shift a time that falls into a daylight saving gap.
"""

from datetime import UTC, datetime

from rowtide.functions.sql import Sql, floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def literal(dt: datetime) -> Sql:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be in UTC."""
    utc_dt = dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
    return f"TIMESTAMP_NTZ '{utc_dt.isoformat(' ')}'"


def duration(micros: Sql) -> Sql:
    """Convert microseconds to an ``interval day to second``."""
    return f"(INTERVAL '0.000001' SECOND * ({micros}))"


def timestamp(micros: Sql) -> Sql:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return f"({_EPOCH} + {duration(micros)})"


def date(micros: Sql) -> Sql:
    """Convert epoch microseconds to a date."""
    return f"date_from_unix_date(int({floor_div(micros, DAY)}))"


def epoch_micros(ts: Sql) -> Sql:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return f"bigint(CAST({ts} - {_EPOCH} AS DECIMAL(18, 6)) * {SECOND})"


def epoch_hour(ts: Sql) -> Sql:
    """Convert a ``timestamp_ntz`` to hours since the epoch, rounded down."""
    return f"(unix_date(CAST({ts} AS DATE)) * 24L + hour({ts}))"


def timestamp_text(micros: Sql) -> Sql:
    """Format epoch microseconds as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return f"substring_index(string({timestamp(micros)}), '.', 1)"


def precise_text(ts: Sql) -> Sql:
    """Format a ``timestamp_ntz`` in the years 1 to 9999 as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return f"rpad(rpad(string({ts}), greatest(length(string({ts})), 20), '.'), 26, '0')"


def duration_text(micros: Sql) -> Sql:
    """Format signed microseconds as ``[-]HH:mm:ss``, with unbounded hours and no fractional seconds."""
    abs_micros = f"abs({micros})"
    return f"""concat(if({micros} < 0, '-', ''), if({abs_micros} < {10 * HOUR}, '0', ''), {abs_micros} DIV {HOUR},
        ':', lpad({abs_micros} DIV {MINUTE} % 60, 2, '0'), ':', lpad({abs_micros} DIV {SECOND} % 60, 2, '0'))"""
