"""One ledger from everything that records work: stored frames, legacy dumps, the timer log and manual entries.

Each source is loaded onto the ledger that the ones before it made, so a timer command can stop a running legacy
frame and a manual entry can book on a task that a timer created. Every frame keeps the source that opened it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.timecols import local_time, seconds_between
from hourglass.operators import replay
from hourglass.operators.scan import ordinal
from hourglass.operators.timesheet import apply_timesheet
from hourglass.operators.views import task_names
from hourglass.session import saved
from hourglass.sources import legacy
from hourglass.sources.ledger import OWNER, Ledger, clean

SOURCES = ("stored", "legacy", "timer", "manual")


@dataclass(frozen=True)
class Consolidated:
    ledger: Ledger              # its frames have a ``source``
    refused_legacy: DataFrame   # legacy rows that can't be read, with the reason
    refused_entries: DataFrame  # manual entries that can't be booked, with the outcome


def _from(frames: DataFrame, source: str) -> DataFrame:
    """Marks the frames that have no source yet."""
    return frames.withColumn("source", F.coalesce("source", F.lit(source)) if "source" in frames.columns else F.lit(source))


def with_legacy_frames(led: Ledger, frames: DataFrame) -> Ledger:
    """A clean ledger with ``frames`` of existing tasks added, numbered on from each owner's highest frame id."""
    known = frames.join(led.tasks.select(OWNER, "task_id"), [OWNER, "task_id"], "left_semi")
    highest = led.frames.groupBy(OWNER).agg(F.max("frame_id").alias("highest"))
    numbered = (ordinal(known, [OWNER], "frame_id", "place").join(highest, OWNER, "left")
                .withColumn("frame_id", F.coalesce("highest", F.lit(0)) + F.col("place") + 1).drop("highest", "place"))
    return led.with_frames(_from(led.frames, "stored").unionByName(_from(numbered, "legacy")))


def consolidate(ledger: Ledger, raw_frames: DataFrame, commands: DataFrame, timesheet: DataFrame) -> Consolidated:
    """Loads all sources in turn. Frames without a task are left out; repeated rows count once."""
    read = saved(legacy.classify(raw_frames))
    led = with_legacy_frames(clean(ledger), legacy.accepted_frames(read))
    led, decided = replay.decide(led.with_frames(saved(led.frames)), commands)
    replayed = replay.build(led, saved(decided)).ledger
    replayed = Ledger(led.projects, saved(replayed.tasks), saved(_from(replayed.frames, "timer")), is_clean=True)
    booked, outcomes = apply_timesheet(replayed, timesheet)
    refused = timesheet.dropDuplicates(["entry_id"]).join(
        outcomes.filter("outcome != 'ok'").select("entry_id", F.col("outcome").alias("reason")), "entry_id")
    return Consolidated(booked.with_frames(_from(booked.frames, "manual")), legacy.rejected_rows(read), refused)


def hours_by_source(ledger: Ledger) -> DataFrame:
    """Seconds per owner, project, task name and local end month, by the source that opened the frames.

    Frames are added up per task and month before names are joined; tasks of one project that share a name, no
    name included, then count together.
    """
    month = F.trunc(F.to_date(local_time(F.col("end_ts"), F.col("end_offset_min"))), "MM")
    seconds = seconds_between(F.col("start_ts"), F.col("end_ts"))
    per_task = (ledger.frames.filter(F.col("end_ts").isNotNull()).groupBy(OWNER, "task_id", month.alias("month"))
                .agg(*[F.sum(F.when(F.col("source") == source, seconds).otherwise(0)).alias(f"{source}_s") for source in SOURCES]))
    names = [OWNER, "project_id", "project", "task", "month"]
    return (per_task.join(task_names(ledger), [OWNER, "task_id"]).groupBy(*names)
            .agg(*[F.sum(f"{source}_s").alias(f"{source}_s") for source in SOURCES])
            .withColumn("total_s", sum(F.col(f"{source}_s") for source in SOURCES)))
