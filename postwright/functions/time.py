"""Time bucketing in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def utc_minute(ts: Column | str) -> Column:
    """Arrival minute as 'yyyy-MM-dd-HHmm' in UTC.

    Counted from the epoch: local times are ambiguous when clocks change.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    minutes = F.floor(F.unix_micros(c) / F.lit(60_000_000))
    day = F.date_from_unix_date(F.floor(minutes / F.lit(1440)).cast("int")).cast("string")
    of_day = F.pmod(minutes, F.lit(1440))
    two_digits = [F.lpad(x.cast("int").cast("string"), 2, "0") for x in (F.floor(of_day / F.lit(60)), of_day % F.lit(60))]
    return F.concat(day, F.lit("-"), *two_digits)


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the [t, t + seconds) bucket, t a multiple of ``seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(step)).cast("bigint") * F.lit(step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with microsecond fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
