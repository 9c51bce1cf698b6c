"""Time-zone, calendar and epoch conversions.

Timestamps are zone-less (``timestamp_ntz``) values holding UTC wall time.
Every helper here works on their calendar fields or on zone-free arithmetic,
so results do not depend on the session time zone: casting to Spark's zoned
``timestamp`` type would shift values, or merge them inside a clock change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(ts_utc: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of a zone-less timestamp holding UTC."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc)


def local_date(ts_utc: Column, zone: str) -> Column:
    """Calendar date in ``zone`` of a UTC instant; clock changes move the edges."""
    return F.to_date(local_time(ts_utc, zone))


def utc_of_local(ts_local: Column, zone: str) -> Column:
    """UTC instant of a wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts_local)


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(d), "month")


def weekday_name(d: Column) -> Column:
    """Capitalised English weekday name, without padding."""
    return F.date_format(d, "EEEE")


EPOCH = "1970-01-01 00:00:00"


def epoch_seconds_to_ts(c: Column) -> Column:
    """Epoch seconds to a zone-less UTC timestamp; null stays null."""
    return F.timestamp_add("SECOND", c, F.lit(EPOCH).cast("timestamp_ntz"))


def epoch_millis_to_ts(c: Column) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp; null stays null."""
    return F.timestamp_add("MILLISECOND", c, F.lit(EPOCH).cast("timestamp_ntz"))


def epoch_to_ts(c: Column, unit: str = "s") -> Column:
    if unit in ("s", "seconds"):
        return epoch_seconds_to_ts(c)
    if unit in ("ms", "millis", "milliseconds"):
        return epoch_millis_to_ts(c)
    raise ValueError(f"unknown epoch unit {unit!r}")


def instant_to_utc_wall(ts: Column) -> Column:
    """A zoned ``timestamp`` (an instant) as zone-less UTC wall time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(EPOCH).cast("timestamp_ntz"))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, from its calendar fields."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("decimal(20,0)")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(20,6)") + F.extract(F.lit("SECOND"), ts)
    return (days * 86_400_000_000 + clock * 1_000_000).cast("bigint")


def ntz_literal(value: str) -> Column:
    """A zone-less timestamp constant, e.g. ``'2024-07-16 18:00:00'``."""
    return F.lit(value).cast("timestamp_ntz")


def whole_seconds(ts: Column) -> Column:
    """Cut a timestamp to the whole second toward the earlier second."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                                F.second(ts))


def days_between(later: Column, earlier: Column) -> Column:
    """Elapsed days between two timestamps, fractions kept, as a double."""
    return (ntz_micros(later) - ntz_micros(earlier)) / F.lit(86_400_000_000.0)
