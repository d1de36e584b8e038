"""Importing legacy text dumps of intervals into typed frames.

Rows carry RFC 3339 text with the writer's offset.  Each distinct row is
either accepted as a frame (instant plus offset minutes, a NULL end meaning a
running frame) or refused with the first reason that applies:

* ``bad_start``: the start is NULL or not a valid time;
* ``bad_end``: an end is given but is not a valid time;
* ``zero_end``: the end is valid but written in year 1 (the zero time some
  writers used for "no end").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import rfc3339


def classify(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with parsed instants, offsets and a ``reason`` (NULL when accepted)."""
    start_ts, start_off, _ = rfc3339.parse(F.col("start_time"))
    end_ts, end_off, end_year = rfc3339.parse(F.col("end_time"))
    parsed = raw.distinct().select(
        "*",
        start_ts.alias("start_ts"), start_off.alias("start_offset_min"),
        end_ts.alias("end_ts"), end_off.alias("end_offset_min"), end_year.alias("end_year"),
    )
    reason = (
        F.when(F.col("start_ts").isNull(), F.lit("bad_start"))
        .when(F.col("end_time").isNotNull() & F.col("end_ts").isNull(), F.lit("bad_end"))
        .when(F.col("end_year") == 1, F.lit("zero_end"))
    )
    return parsed.withColumn("reason", reason).drop("end_year")


def accepted_frames(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "owner_id", F.col("id").alias("frame_id"), "task_id",
        "start_ts", "start_offset_min", "end_ts", "end_offset_min")


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "owner_id", "id", "reason", "start_time", "end_time")
