"""Row-level views of the ledger: selections, name lookups, listings and checks.

Every function takes a :class:`~hourglass.sources.ledger.Ledger` as read and
returns a DataFrame for all owners at once.  Functions that work on the clean
ledger clean it themselves (see ``hourglass.sources.ledger``); a ledger that
is already clean passes through unchanged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.names import contains_pattern
from hourglass.functions.timecols import local_range_prefilter, seconds_between, with_time_columns
from hourglass.operators.scan import ordinal
from hourglass.sources.ledger import OWNER, Ledger, clean, counted_once, owners_with_projects

FRAME_COLUMNS = ["owner_id", "frame_id", "task_id", "start_ts", "start_offset_min", "end_ts", "end_offset_min"]


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def as_instant(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def task_names(ledger: Ledger) -> DataFrame:
    """Clean tasks with their project's id and name: the name columns of every report."""
    projects = ledger.projects.select(OWNER, "project_id", F.col("name").alias("project"))
    return (
        ledger.tasks.select(OWNER, "task_id", "project_id", F.col("name").alias("task"), "monthly")
        .join(projects, [OWNER, "project_id"])
    )


def open_frames(ledger: Ledger) -> DataFrame:
    frames = clean(ledger, F.col("end_ts").isNull()).frames
    return frames.select(OWNER, "frame_id", "task_id", "start_ts", "start_offset_min")


def closed_frames(ledger: Ledger) -> DataFrame:
    frames = clean(ledger, F.col("end_ts").isNotNull()).frames
    return frames.select(*FRAME_COLUMNS, seconds_between(F.col("start_ts"), F.col("end_ts")).alias("dur_s"))


def frame_time_columns(ledger: Ledger) -> DataFrame:
    frames = with_time_columns(clean(ledger).frames)
    return frames.select(OWNER, "frame_id", "dur_s", "start_local", "end_local",
                         "start_date", "end_date", "end_date_utc")


def ended_between(ledger: Ledger, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Closed frames whose local end date lies in ``[start, end)``; a None bound is open."""
    frames = with_time_columns(
        clean(ledger, local_range_prefilter("end_ts", "end_offset_min", start, end)).frames)
    cond = F.col("end_ts").isNotNull()
    if start is not None:
        cond = cond & (F.col("end_date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("end_date") < F.lit(as_date(end)))
    return frames.filter(cond).select(OWNER, "frame_id", "task_id", "end_local")


def contained_in(ledger: Ledger, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Frames with ``start_ts >= start`` and ``end_ts <= end``; running ones by start alone."""
    lo, hi = F.lit(as_instant(start)), F.lit(as_instant(end))
    cond = (F.col("start_ts") >= lo) & (F.col("end_ts").isNull() | (F.col("end_ts") <= hi))
    frames = clean(ledger, cond).frames
    return frames.select(OWNER, "frame_id", "task_id",
                         seconds_between(F.col("start_ts"), F.col("end_ts")).alias("dur_s"))


def day_spine(owners: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day of ``[start, end]`` for each owner; empty when start > end."""
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        return owners.select(OWNER, F.lit(None).cast("date").alias("day")).limit(0)
    days = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))
    return owners.select(OWNER, F.explode(days).alias("day"))


def owner_days(ledger: Ledger, start: dt.date | str, end: dt.date | str) -> DataFrame:
    return day_spine(owners_with_projects(ledger.projects), start, end)


def frames_by_day(ledger: Ledger, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Closed frames lying within one local day of ``[start, end]``, with that day.

    Written as a filter on the frame's own dates (start date = end date) instead
    of a range join of frames against a day spine.
    """
    lo, hi = as_date(start), as_date(end)
    pre = local_range_prefilter("end_ts", "end_offset_min", lo, hi + dt.timedelta(days=1))
    frames = with_time_columns(clean(ledger, pre).frames)
    same_day = (F.col("end_ts").isNotNull() & (F.col("start_date") == F.col("end_date"))
                & F.col("end_date").between(F.lit(lo), F.lit(hi)))
    return frames.filter(same_day).select(OWNER, "frame_id", "task_id", F.col("end_date").alias("day"))


def activity_days(ledger: Ledger, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Distinct (owner, task, day) with a closed frame lying within that local day."""
    once = counted_once(ledger)
    days = frames_by_day(replace(once, is_clean=True), start, end).select(OWNER, "task_id", "day").distinct()
    return days.join(once.tasks.select(OWNER, "task_id"), [OWNER, "task_id"], "left_semi")


def filter_by_name(ledger: Ledger, project: str | None, task: str | None) -> DataFrame:
    """Clean tasks whose project and task names contain the given patterns."""
    named = task_names(clean(ledger))
    keep = contains_pattern(F.col("project"), project) & contains_pattern(F.col("task"), task)
    return named.filter(keep).select(OWNER, "task_id", "project", "task")


def enrich_frames(ledger: Ledger) -> DataFrame:
    """Distinct frames, orphans included, with task and project names where they exist."""
    tasks = ledger.tasks.select(OWNER, "task_id", F.col("name").alias("task"),
                                F.coalesce(F.col("monthly"), F.lit(False)).alias("monthly"),
                                F.col("project_id").alias("task_project_id"))
    projects = ledger.projects.select(OWNER, F.col("project_id").alias("task_project_id"),
                                      F.col("project_id"), F.col("name").alias("project"))
    return (
        ledger.frames.distinct()
        .join(tasks, [OWNER, "task_id"], "left")
        .join(projects, [OWNER, "task_project_id"], "left")
        .select(OWNER, "frame_id", "task_id", "task", "monthly", "project_id", "project",
                "start_ts", "start_offset_min", "end_ts", "end_offset_min")
    )


def list_projects(ledger: Ledger) -> DataFrame:
    """Every project as stored, with its number of tasks."""
    counts = ledger.tasks.groupBy(OWNER, "project_id").agg(F.count(F.lit(1)).alias("n_tasks"))
    return (
        ledger.projects.join(counts, [OWNER, "project_id"], "left")
        .select(OWNER, "project_id", "name", F.coalesce(F.col("n_tasks"), F.lit(0)).alias("n_tasks"))
    )


def list_tasks(ledger: Ledger) -> DataFrame:
    return task_names(clean(ledger)).select(OWNER, "task_id", "project_id", "project", "task", "monthly")


def index_frames(frames: DataFrame, out: str = "frame_index") -> DataFrame:
    """Adds the zero-based index of each frame among its task's frames in frame_id order."""
    return ordinal(frames, [OWNER, "task_id"], "frame_id", out)


def indexed_frames(ledger: Ledger) -> DataFrame:
    once = counted_once(ledger)
    numbered = index_frames(once.frames).select(OWNER, "frame_id", "task_id", "frame_index")
    return numbered.join(once.tasks.select(OWNER, "task_id"), [OWNER, "task_id"], "left_semi")


def orphan_tasks(ledger: Ledger) -> DataFrame:
    return ledger.tasks.join(ledger.projects.select(OWNER, "project_id"), [OWNER, "project_id"], "left_anti")


def cascade_orphans(ledger: Ledger) -> DataFrame:
    """Per owner, the tasks and frames removed by cascading from missing projects and tasks."""
    frames = ledger.frames.select(OWNER, "frame_id", "task_id").distinct()
    orphans = orphan_tasks(ledger)
    valid = ledger.tasks.join(orphans.select(OWNER, "task_id"), [OWNER, "task_id"], "left_anti")
    lost_frames = frames.join(valid.select(OWNER, "task_id"), [OWNER, "task_id"], "left_anti")
    t = orphans.groupBy(OWNER).agg(F.count(F.lit(1)).alias("orphan_tasks"))
    f = lost_frames.groupBy(OWNER).agg(F.count(F.lit(1)).alias("orphan_frames"))
    return (
        t.join(f, OWNER, "full")
        .select(OWNER, F.coalesce("orphan_tasks", F.lit(0)).alias("orphan_tasks"),
                F.coalesce("orphan_frames", F.lit(0)).alias("orphan_frames"))
    )


def empty_tasks(ledger: Ledger) -> DataFrame:
    """Tasks of existing projects that no frame row names, running frames included."""
    named = ledger.frames.select(OWNER, "task_id")
    tasks = ledger.tasks.join(ledger.projects.select(OWNER, "project_id"), [OWNER, "project_id"], "left_semi")
    return tasks.join(named, [OWNER, "task_id"], "left_anti").select(OWNER, "task_id", "project_id", "name")


def validate_ledger(ledger: Ledger) -> DataFrame:
    """Integrity problems, one row per (entity, owner_id, id, problem)."""
    frames = ledger.frames

    def problem(df: DataFrame, entity: str, id_col: str, name: str) -> DataFrame:
        return df.select(F.lit(entity).alias("entity"), OWNER, F.col(id_col).alias("id"),
                         F.lit(name).alias("problem"))

    repeated = frames.groupBy(OWNER, "frame_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    distinct = frames.distinct()
    orphan_frames = distinct.join(ledger.tasks.select(OWNER, "task_id"), [OWNER, "task_id"], "left_anti")
    running = distinct.filter(F.col("end_ts").isNull())
    first_running = running.groupBy(OWNER).agg(F.min("frame_id").alias("first_id"))
    extra = running.join(first_running, OWNER).filter(F.col("frame_id") > F.col("first_id"))
    negative = distinct.filter(F.col("end_ts") < F.col("start_ts"))

    task_first = (ledger.tasks.filter(F.col("name").isNotNull())
                  .groupBy(OWNER, "project_id", "name").agg(F.min("task_id").alias("first_id")))
    dup_tasks = ledger.tasks.join(task_first, [OWNER, "project_id", "name"]).filter(
        F.col("task_id") > F.col("first_id"))
    project_first = (ledger.projects.filter(F.col("name").isNotNull())
                     .groupBy(OWNER, "name").agg(F.min("project_id").alias("first_id")))
    dup_projects = ledger.projects.join(project_first, [OWNER, "name"]).filter(
        F.col("project_id") > F.col("first_id"))

    parts = [
        problem(repeated, "frame", "frame_id", "repeated_row"),
        problem(orphan_frames, "frame", "frame_id", "orphan"),
        problem(extra, "frame", "frame_id", "extra_running"),
        problem(negative, "frame", "frame_id", "negative"),
        problem(orphan_tasks(ledger), "task", "task_id", "orphan"),
        problem(dup_tasks, "task", "task_id", "duplicate_name"),
        problem(dup_projects, "project", "project_id", "duplicate_name"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
