"""Time columns derived from a frame's instants and the writer's UTC offsets.

Instants are stored in UTC; the local wall-clock time is the instant moved by
the offset and is returned as ``timestamp_ntz`` so no session time zone can
shift it again.  Durations are signed whole seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets are written in minutes and stay far below this bound in real data;
# filters pushed into the scan keep rows beyond it so they stay exact.
MAX_OFFSET_MIN = 2 * 24 * 60


def seconds_between(start: Column, end: Column) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def local_time(instant: Column, offset_min: Column) -> Column:
    """Wall-clock time of ``instant`` at a UTC offset, as ``timestamp_ntz``."""
    moved = F.timestamp_add("MINUTE", offset_min, instant)
    return moved.cast("timestamp_ntz")


def with_time_columns(frames: DataFrame) -> DataFrame:
    """Adds dur_s, start_local, end_local, start_date, end_date and end_date_utc."""
    return (
        frames
        .withColumn("dur_s", seconds_between(F.col("start_ts"), F.col("end_ts")))
        .withColumn("start_local", local_time(F.col("start_ts"), F.col("start_offset_min")))
        .withColumn("end_local", local_time(F.col("end_ts"), F.col("end_offset_min")))
        .withColumn("start_date", F.to_date("start_local"))
        .withColumn("end_date", F.to_date("end_local"))
        .withColumn("end_date_utc", F.to_date("end_ts"))
    )


def _as_datetime(day: dt.date | str) -> dt.datetime:
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def local_range_prefilter(column: str, offset_column: str,
                          low: dt.date | str | None, high: dt.date | str | None) -> Column:
    """A necessary condition, on stored columns only, for a local date in [low, high).

    ``column`` is an instant and ``offset_column`` its offset; the range is in
    local dates.  The bound is widened by the largest ordinary offset, and rows
    with extraordinary offsets are kept, so the filter never drops a match
    while still letting Parquet skip row groups by their min/max statistics.
    """
    margin = dt.timedelta(minutes=MAX_OFFSET_MIN)
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(column) >= F.lit(_as_datetime(low) - margin))
    if high is not None:
        cond = cond & (F.col(column) < F.lit(_as_datetime(high) + margin))
    wild = (F.col(offset_column) >= MAX_OFFSET_MIN) | (F.col(offset_column) <= -MAX_OFFSET_MIN)
    return cond | wild
