"""Time helpers: wall clocks, epoch seconds and text timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR_SECONDS = 900


def wall_clock(ts: Column, zone: Column) -> Column:
    """An instant (TIMESTAMP) as naive wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), zone, ts.cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch for TIMESTAMP or TIMESTAMP_NTZ (read as UTC)."""
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000.0)


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def parse_text_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' text; null if neither."""
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    full = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    day = F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))
    return F.coalesce(full, day).cast("timestamp_ntz")


def add_hours(ts: Column, hours: Column) -> Column:
    return ts + F.make_dt_interval(F.lit(0), hours.cast("int"))


def hours_interval(h: int) -> Column:
    return F.expr(f"INTERVAL {int(h)} HOURS")


def minutes_interval(m: int) -> Column:
    return F.expr(f"INTERVAL {int(m)} MINUTES")


def days_interval(d: int) -> Column:
    return F.expr(f"INTERVAL {int(d)} DAYS")
