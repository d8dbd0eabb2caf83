"""Parse and format the timestamps of log lines. The session time zone must be UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_DATETIME_PATTERN = f"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_TIME_PATTERN}"
_OFFSET_HOURS = "[+-](?:[01][0-9]|2[0-3])"

# Examples: "Feb  9 08:01:02", "2024-02-09T08:01:02.5+01:00" and "2024-02-09T08:01:02.500+0100".
YEARLESS_TIME = f"(?:{MONTHS.replace(',', '|')}) [ 0-9][0-9] {_TIME_PATTERN}"
RFC3339_TIME = (
    rf"{_DATETIME_PATTERN}(?:\.[0-9]{{1,9}})?(?:Z|{_OFFSET_HOURS}:[0-5][0-9])"
)
FLUENTBIT_TIME = rf"{_DATETIME_PATTERN}(?:\.[0-9]+)?{_OFFSET_HOURS}[0-5][0-9]"

# Spark stores timestamps as microseconds in a bigint.
_MAX_EPOCH_MS = (2**63 - 1) // 1000
# The Gregorian calendar repeats every 400 years.
_CALENDAR_CYCLE_MS = 146_097 * 86_400_000


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_yearless_timestamp(text: str, year: int | None) -> Column:
    """Parse a column that matches :data:`YEARLESS_TIME`, returning null for an invalid date or time.

    The value is interpreted as UTC in ``year``, or in the current year if ``year`` is None.
    """
    year_expr = (
        "cast(year(current_date()) as string)" if year is None else f"'{year:04d}'"
    )
    return expr(f"""try_cast(
        concat_ws('-', {year_expr}, cast(find_in_set(left({text}, 3), '{MONTHS}') as string), ltrim(substr({text}, 5)))
        as timestamp)""")


def parse_offset_timestamp(text: str, offset_width: int) -> Column:
    """Parse a column that ends in ``Z`` or a UTC offset, returning null for an invalid date or time.

    The offset is applied manually because Spark's cast rejects offsets beyond 18 hours.
    """
    offset = f"right({text}, {offset_width})"
    sign = f"left({offset}, 1)"
    return expr(f"""case
        when endswith({text}, 'Z') then try_cast(left({text}, length({text}) - 1) as timestamp)
        else try_cast(left({text}, length({text}) - {offset_width}) as timestamp) - make_dt_interval(
            0, try_cast(left({offset}, 3) as int), try_cast({sign} || right({text}, 2) as int))
        end""")


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the supported range of about +/-292,000 years."""
    return when(
        epoch_ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), timestamp_millis(epoch_ms)
    )


def format_epoch_ms(epoch_ms: str) -> Column:
    """Format any epoch milliseconds as ``2024-02-09T08:01:02.500`` in UTC, with a signed or longer year as needed."""
    cycle_timestamp = f"timestamp_millis({epoch_ms} % {_CALENDAR_CYCLE_MS})"
    year = f"year({cycle_timestamp}) + 400 * ({epoch_ms} div {_CALENDAR_CYCLE_MS})"
    padded_year = f"if(abs({year}) > 999, string({year}), if({year} < 0, '-', '') || lpad(string(abs({year})), 4, '0'))"
    return expr(
        f"""{padded_year} || date_format({cycle_timestamp}, "-MM-dd'T'HH:mm:ss.SSS")"""
    )


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def format_period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Format :func:`period_start` with minute precision, for use as a directory name."""
    return date_format(period_start(timestamp, period), "yyyy-MM-dd-HHmm")
