"""Arithmetic on epoch milliseconds, independent of the session time zone.

A phone may send any bigint as its timestamp, such as nanoseconds or a sentinel for 'unknown'. These
functions are overflow-safe, so a single bad timestamp cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_MAX_DURATION_MS = 2**63 - 1
# The Gregorian calendar repeats every 400 years, and so do daylight saving time rules.
_CALENDAR_CYCLE_MS = 146_097 * DAY_MS


def floor_to(value: Column | str, width: int) -> Column:
    """Round `value` down to a multiple of `width`. Return null on bigint underflow."""
    return F.try_subtract(value, F.pmod(value, F.lit(width)))


def floor_div(value: Column | str, divisor: int, offset: int = 0) -> Column:
    """Return the exact floor division of `value + offset` by `divisor`."""
    value = F.col(value) if isinstance(value, str) else value
    remainder = value % divisor + offset
    return F.call_function("div", value, F.lit(divisor)) + F.floor(remainder / divisor)


def time_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start`, capped at the maximum bigint, or null if either input is null."""
    start, end = (F.col(col) if isinstance(col, str) else col for col in (start, end))
    return F.coalesce(F.try_subtract(end, start), F.when(end > start, _MAX_DURATION_MS))


def utc_day(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def format_clock_time(epoch_ms: Column, zone: str = "UTC") -> Column:
    """An instant on the 12-hour clock of `zone` as hh:mm:ss:SSS; midnight is 12:00:00:000."""
    if zone != "UTC":
        # Shift extreme timestamps into range, keeping their position in the 400-year cycle.
        cycles = F.greatest(
            F.least(floor_div(epoch_ms, _CALENDAR_CYCLE_MS), F.lit(1)), F.lit(-2)
        )
        shifted_ms = cycles * _CALENDAR_CYCLE_MS + F.pmod(
            epoch_ms, F.lit(_CALENDAR_CYCLE_MS)
        )
        epoch_ms = F.unix_millis(
            F.from_utc_timestamp(F.timestamp_millis(shifted_ms), zone)
        )

    def extract_field(unit_ms: int, period_ms: int) -> Column:
        return F.call_function(
            "div", F.pmod(epoch_ms, F.lit(period_ms)), F.lit(unit_ms)
        )

    fields = [
        ((extract_field(HOUR_MS, DAY_MS) + 11) % 12 + 1, 2),
        (extract_field(MINUTE_MS, HOUR_MS), 2),
        (extract_field(SECOND_MS, MINUTE_MS), 2),
        (extract_field(1, SECOND_MS), 3),
    ]
    return F.concat_ws(
        ":", *(F.lpad(value.cast("string"), width, "0") for value, width in fields)
    )
