"""Strict date and timestamp parsing, and arithmetic independent of the session time zone.

Timestamps are handled as wall-clock values (``timestamp_ntz``). Every parser returns null for input
that does not match its format or is not a valid date or time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are Gulf Standard Time, which has no daylight saving.
LOCAL_OFFSET = "INTERVAL 4 HOURS"

_PERIOD_UNITS = {"weekly": "week", "monthly": "month"}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_FRACTION = r"(\.\d+)?"


def _parse(text: Column, pattern: str, data_type: str = "timestamp_ntz") -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date."""
    return _parse(text, _DATE, "date")


def parse_minute(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM`` timestamp, the format used for event times."""
    return _parse(text, rf"{_DATE} \d\d:\d\d")


def parse_date_or_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional ``HH:MM`` or ``HH:MM:SS`` after ``T`` or a space.

    The time defaults to midnight.
    """
    return _parse(text, rf"{_DATE}([T ]\d\d:\d\d(:\d\d)?)?")


def parse_date_and_time(date: Column, time: Column) -> Column:
    """Combine a ``YYYY-MM-DD`` column and an ``HH:MM`` column into a timestamp."""
    return parse_minute(F.concat(date, F.lit(" "), time))


def parse_timestamp_seconds(text: Column, allow_fraction: bool = False) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS`` timestamp, optionally allowing fractional seconds."""
    return _parse(text, f"{_DATE}T{_TIME}{_FRACTION if allow_fraction else ''}")


def parse_utc(text: Column) -> Column:
    """Parse a UTC timestamp in any writer's format: ``T`` or space, optional fraction and ``Z``."""
    return _parse(text, f"{_DATE}[T ]{_TIME}{_FRACTION}Z?")


def parse_iso(text: Column) -> Column:
    """Parse like `parse_utc`, but also accept timestamps with an offset and convert them to UTC."""
    with_offset = _parse(
        text, rf"{_DATE}[T ]{_TIME}{_FRACTION}[+-]\d\d:\d\d", "timestamp"
    )
    return F.coalesce(parse_utc(text), instant_to_utc_ntz(with_offset))


def utc_to_local(utc_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` from UTC to local time."""
    return utc_ntz + F.expr(LOCAL_OFFSET)


def instant_to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(instant)


def utc_ntz_to_instant(utc_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to an instant."""
    return F.timestamp_seconds(seconds_between(F.expr(_EPOCH), utc_ntz))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def utc_text(instant: Column) -> Column:
    """Format an instant as ``YYYY-MM-DDTHH:MM:SS`` in UTC."""
    return F.translate(
        F.substring(instant_to_utc_ntz(instant).cast("string"), 1, 19), " ", "T"
    )


def precise_utc_text(instant: Column) -> Column:
    """Format an instant as ``YYYY-MM-DDTHH:MM:SS.ffffffZ``."""
    micros = F.pmod(F.unix_micros(instant), F.lit(1_000_000)).cast("string")
    return F.concat(utc_text(instant), F.lit("."), F.lpad(micros, 6, "0"), F.lit("Z"))


def period_starting_at(start: Column, period: str) -> Column:
    """Return a (period, start_date, end_date) struct spanning seven days or through month end."""
    if period not in _PERIOD_UNITS:
        raise ValueError(f"period must be one of {list(_PERIOD_UNITS)}, not {period!r}")
    end = F.date_add(start, 6) if period == "weekly" else F.last_day(start)
    return F.struct(
        F.lit(period).alias("period"), start.alias("start_date"), end.alias("end_date")
    )


def period_containing(day: Column, period: str) -> Column:
    """Return the period struct for the Monday-to-Sunday week or calendar month containing `day`."""
    return period_starting_at(F.trunc(day, _PERIOD_UNITS.get(period, "")), period)
