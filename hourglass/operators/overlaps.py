"""Finds time that is booked more than once: by overlapping frames of one task, or by several tasks at a time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.operators.views import task_names
from hourglass.session import saved
from hourglass.sources.ledger import OWNER, Ledger, counted_once

DAY_S = 86_400
# Rows that a task sorts at a time, roughly: larger ledgers are spread over more tasks, not over larger ones.
TASK_ROWS = 1 << 19
TASK_DAY = [OWNER, "day", "task_id"]


def _parts_by_day(frames: DataFrame) -> DataFrame:
    """``owner_id, task_id, day, s, e``: what closed frames cover, from second ``s`` up to ``e``, cut at UTC midnights."""
    times = frames.filter(F.col("end_ts").isNotNull()).select(
        OWNER, "task_id", F.unix_seconds("start_ts").alias("start"), F.unix_seconds("end_ts").alias("end"))
    first, last = F.floor(F.col("start") / DAY_S), F.floor((F.col("end") - 1) / DAY_S)
    days = times.filter("end > start").select("*", F.explode(F.sequence(first, last)).alias("n"))
    return days.select(OWNER, "task_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("n").cast("int")).alias("day"),
                       F.greatest("start", F.col("n") * DAY_S).alias("s"), F.least("end", (F.col("n") + 1) * DAY_S).alias("e"))


def _spread_by_day(rows: DataFrame, n_rows: int) -> DataFrame:
    """Brings each owner's days together, about TASK_ROWS rows to a partition."""
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))
    return rows.repartition(parts, OWNER, "day")


def double_booked_time(ledger: Ledger) -> DataFrame:
    """Per owner, UTC day and task: seconds booked, seconds covered, and those that another task covers too.

    Overlapping frames of a task are first joined to stretches. Going through an owner's day, stretches that begin
    and end are then counted; where just one is open, the sum of the open ones' ids names its task. Everything is
    grouped by day, so a shared account's frames spread over its days.
    """
    led = counted_once(ledger)
    parts = _parts_by_day(led.frames).join(led.tasks.select(OWNER, "task_id"), [OWNER, "task_id"], "left_semi")
    parts = _spread_by_day(parts, ledger.frames.count())
    earlier = Window.partitionBy(*TASK_DAY).orderBy("s", "e")
    reached = F.max("e").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("s") > F.col("reached"), 1).otherwise(0)).over(
        earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stretches = saved(parts.withColumn("reached", reached).withColumn("stretch", stretch).groupBy(*TASK_DAY, "stretch").agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.sum(F.col("e") - F.col("s")).alias("booked_s")))
    covered = stretches.groupBy(*TASK_DAY).agg(F.sum("booked_s").alias("booked_s"), F.sum(F.col("e") - F.col("s")).alias("covered_s"))

    task = F.col("task_id").cast("decimal(38,0)")
    ends = F.explode(F.array(F.struct(F.col("s").alias("at"), F.lit(1).alias("n"), task.alias("ids")),
                             F.struct(F.col("e").alias("at"), F.lit(-1).alias("n"), (-task).cast("decimal(38,0)").alias("ids"))))
    changes = (_spread_by_day(stretches, 2 * stretches.count()).select(OWNER, "day", ends.alias("x")).groupBy(OWNER, "day", "x.at")
               .agg(F.sum("x.n").alias("n"), F.sum("x.ids").alias("ids")))
    in_day = Window.partitionBy(OWNER, "day").orderBy("at")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alone = (changes.select(OWNER, "day", (F.lead("at").over(in_day) - F.col("at")).alias("length"), F.sum("n").over(so_far).alias("n_open"),
                            F.sum("ids").over(so_far).alias("ids")).filter("n_open = 1")
             .groupBy(OWNER, "day", F.col("ids").cast("long").alias("task_id")).agg(F.sum("length").alias("alone_s")))
    return (covered.join(alone, TASK_DAY, "left").join(task_names(led), [OWNER, "task_id"])
            .select(OWNER, "day", "task_id", "project", "task", "booked_s", "covered_s",
                    (F.col("covered_s") - F.coalesce("alone_s", F.lit(0))).alias("shared_s")))
