"""Timer commands applied to the ledger: start, stop, cancel and shift.

Each function takes the clean ledger and a command log and applies, per owner,
that owner's first command of one kind (lowest ``seq``), returning the new
ledger and one outcome row per applied command.  Commands are counted once
per (owner_id, seq) and their ``op`` is compared trimmed and lower-cased.

* start: ``invalid`` (no project or task name), ``project_missing``,
  ``already_running`` (a running frame belongs to that task), ``declined``
  (another task runs and ``switch`` is not true), else ``ok``: running frames
  end at the command's unshifted time, a missing task is created and a frame
  opens at ``ts + delta_s``.
* stop: ``not_running`` or ``ok``: running frames end at ``ts + delta_s``.
* cancel: ``not_running`` or ``ok``: running frames are deleted, then every
  task of the owner left without frames.
* shift: ``not_running`` or ``ok``: running frames start at ``s + delta_s``,
  with ``s`` the start of the lowest-id running frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.timecols import seconds_between
from hourglass.operators.intake import lowest_project_ids, lowest_task_ids, missing_name, op_name
from hourglass.session import cut, saved
from hourglass.sources.ledger import OWNER, Ledger, clean

_CMD_FIELDS = ["seq", "ts", "offset_min", "project", "task", "delta_s", "switch"]


def first_command(commands: DataFrame, op: str) -> DataFrame:
    """Each owner's lowest-seq command of operation ``op``."""
    once = commands.dropDuplicates([OWNER, "seq"]).filter(op_name(F.col("op")) == op)
    return (once.groupBy(OWNER).agg(F.min_by(F.struct(*_CMD_FIELDS), F.col("seq")).alias("c"))
            .select(OWNER, *[F.col(f"c.{c}").alias(c) for c in _CMD_FIELDS]))


def _running_summary(frames: DataFrame) -> DataFrame:
    """Per owner with running frames: the lowest running frame's id, task and start."""
    return (frames.filter(F.col("end_ts").isNull()).groupBy(OWNER)
            .agg(F.min_by(F.struct("frame_id", "task_id", "start_ts"), F.col("frame_id")).alias("r"))
            .select(OWNER, F.col("r.frame_id").alias("run_frame"), F.col("r.task_id").alias("run_task"),
                    F.col("r.start_ts").alias("run_start")))


def _finished(frames: DataFrame) -> DataFrame:
    return frames.filter(F.col("end_ts").isNotNull())


def _closed_at(frames: DataFrame, closing: DataFrame) -> DataFrame:
    """``frames`` with the running ones of the owners in ``closing`` ended; only running frames meet the commands."""
    running = frames.filter(F.col("end_ts").isNull()).join(closing, OWNER, "left").select(
        OWNER, "frame_id", "task_id", "start_ts", "start_offset_min",
        F.col("close_ts").alias("end_ts"),
        F.when(F.col("close_ts").isNull(), F.col("end_offset_min")).otherwise(F.col("close_off")).alias("end_offset_min"))
    return _finished(frames).unionByName(running)


def _max_ids(ledger: Ledger) -> tuple[DataFrame, DataFrame]:
    max_f = ledger.frames.groupBy(OWNER).agg(F.max("frame_id").alias("max_fid"))
    max_t = ledger.tasks.groupBy(OWNER).agg(F.max("task_id").alias("max_tid"))
    return max_f, max_t


def start_timers(ledger: Ledger, commands: DataFrame) -> tuple[Ledger, DataFrame]:
    led = clean(ledger)
    if not ledger.is_clean:
        # The checks, the highest ids and the new ledger all read the clean frames.
        led = led.with_frames(saved(led.frames))
    cmd = first_command(commands, "start")
    p_ids = lowest_project_ids(led.projects).withColumnRenamed("name", "project")
    t_ids = lowest_task_ids(led.tasks).withColumnRenamed("name", "task")
    running = led.frames.filter(F.col("end_ts").isNull())
    max_f, max_t = _max_ids(led)
    cmd = (cmd.join(p_ids, [OWNER, "project"], "left")
           .join(t_ids, [OWNER, "project_id", "task"], "left")
           .join(_running_summary(led.frames), OWNER, "left")
           .join(max_f, OWNER, "left").join(max_t, OWNER, "left"))
    same = (running.select(OWNER, "task_id").distinct().withColumn("same_running", F.lit(True)))
    cmd = cmd.join(same, [OWNER, "task_id"], "left")
    outcome = (
        F.when(missing_name(F.col("project")) | missing_name(F.col("task")), "invalid")
        .when(F.col("project_id").isNull(), "project_missing")
        .when(F.coalesce(F.col("same_running"), F.lit(False)), "already_running")
        .when(F.col("run_frame").isNotNull() & ~F.coalesce(F.col("switch"), F.lit(False)), "declined")
        .otherwise("ok")
    )
    decided = cmd.withColumn("outcome", outcome).withColumn("ok", F.col("outcome") == "ok")
    decided = decided.select(
        "*",
        F.when(F.col("ok"), F.coalesce(F.col("max_fid"), F.lit(0)) + 1).alias("new_frame_id"),
        F.when(F.col("ok"), F.coalesce(F.col("task_id"), F.coalesce(F.col("max_tid"), F.lit(0)) + 1)).alias("use_task_id"),
        F.when(F.col("ok") & F.col("task_id").isNull(), F.lit(True)).alias("creates_task"),
    )
    decided = cut(decided)  # the new frames and tasks and the outcomes all rest on these few rows
    ok = decided.filter("ok")
    closing = ok.select(OWNER, F.col("ts").alias("close_ts"), F.col("offset_min").alias("close_off"))
    frames = (
        _closed_at(led.frames, closing)
        .unionByName(ok.select(OWNER, F.col("new_frame_id").alias("frame_id"), F.col("use_task_id").alias("task_id"),
                               F.timestamp_add("SECOND", F.col("delta_s"), F.col("ts")).alias("start_ts"),
                               F.col("offset_min").alias("start_offset_min"),
                               F.lit(None).cast("timestamp").alias("end_ts"),
                               F.lit(None).cast("int").alias("end_offset_min")))
    )
    tasks = led.tasks.unionByName(
        ok.filter(F.col("creates_task")).select(OWNER, F.col("use_task_id").alias("task_id"), "project_id",
                                                F.col("task").alias("name"), F.lit(False).alias("monthly")))
    out = decided.select(OWNER, "seq", "outcome", F.col("new_frame_id").alias("frame_id"),
                         F.col("use_task_id").alias("task_id"),
                         F.when(F.col("ok"), F.col("run_frame")).alias("closed_frame_id"))
    return Ledger(led.projects, tasks, frames, is_clean=True), out


def stop_timers(ledger: Ledger, commands: DataFrame) -> tuple[Ledger, DataFrame]:
    led = clean(ledger)
    cmd = first_command(commands, "stop").join(_running_summary(led.frames), OWNER, "left")
    cmd = cmd.withColumn("ok", F.col("run_frame").isNotNull())
    closing = cmd.filter("ok").select(OWNER, F.timestamp_add("SECOND", F.col("delta_s"), F.col("ts")).alias("close_ts"),
                                      F.col("offset_min").alias("close_off"))
    frames = _closed_at(led.frames, closing)
    stopped_tasks = cmd.filter("ok").select(OWNER, F.col("run_task").alias("task_id"))
    totals = (frames.join(stopped_tasks, [OWNER, "task_id"], "left_semi")
              .groupBy(OWNER, "task_id")
              .agg(F.sum(seconds_between(F.col("start_ts"), F.col("end_ts"))).alias("task_total_s"))
              .withColumnRenamed("task_id", "run_task"))
    out = (cmd.join(totals, [OWNER, "run_task"], "left")
           .join(closing, OWNER, "left")
           .select(OWNER, "seq", F.when(F.col("ok"), "ok").otherwise("not_running").alias("outcome"),
                   F.when(F.col("ok"), F.col("run_frame")).alias("frame_id"),
                   F.when(F.col("ok"), seconds_between(F.col("run_start"), F.col("close_ts"))).alias("dur_s"),
                   F.when(F.col("ok"), F.col("task_total_s").cast("long")).alias("task_total_s")))
    return Ledger(led.projects, led.tasks, frames, is_clean=True), out


def cancel_timers(ledger: Ledger, commands: DataFrame) -> tuple[Ledger, DataFrame]:
    led = clean(ledger)
    cmd = first_command(commands, "cancel").join(_running_summary(led.frames), OWNER, "left")
    cmd = cmd.withColumn("ok", F.col("run_frame").isNotNull())
    cancelling = cmd.filter("ok").select(OWNER)
    others = led.frames.filter(F.col("end_ts").isNull()).join(cancelling, OWNER, "left_anti")
    frames = _finished(led.frames).unionByName(others)
    owner_tasks = led.tasks.join(cancelling, OWNER, "left_semi")
    pruned = owner_tasks.join(frames.select(OWNER, "task_id").distinct(), [OWNER, "task_id"], "left_anti")
    tasks = led.tasks.join(pruned.select(OWNER, "task_id"), [OWNER, "task_id"], "left_anti")
    n_pruned = pruned.groupBy(OWNER).agg(F.count(F.lit(1)).alias("n_tasks_pruned"))
    out = (cmd.join(n_pruned, OWNER, "left")
           .select(OWNER, "seq", F.when(F.col("ok"), "ok").otherwise("not_running").alias("outcome"),
                   F.when(F.col("ok"), F.col("run_frame")).alias("frame_id"),
                   F.when(F.col("ok"), F.coalesce(F.col("n_tasks_pruned"), F.lit(0))).alias("n_tasks_pruned")))
    return Ledger(led.projects, tasks, frames, is_clean=True), out


def shift_timers(ledger: Ledger, commands: DataFrame) -> tuple[Ledger, DataFrame]:
    led = clean(ledger)
    cmd = first_command(commands, "shift").join(_running_summary(led.frames), OWNER, "left")
    cmd = cmd.withColumn("ok", F.col("run_frame").isNotNull()).withColumn(
        "new_start", F.timestamp_add("SECOND", F.col("delta_s"), F.col("run_start")))
    moving = cmd.filter("ok").select(OWNER, "new_start")
    moved = (led.frames.filter(F.col("end_ts").isNull()).join(moving, OWNER, "left")
             .withColumn("start_ts", F.coalesce("new_start", "start_ts")).drop("new_start"))
    frames = _finished(led.frames).unionByName(moved)
    out = cmd.select(OWNER, "seq", F.when(F.col("ok"), "ok").otherwise("not_running").alias("outcome"),
                     F.when(F.col("ok"), F.col("run_frame")).alias("frame_id"),
                     F.when(F.col("ok"), seconds_between(F.col("run_start"), F.col("ts"))).alias("elapsed_before_s"),
                     F.when(F.col("ok"), seconds_between(F.col("new_start"), F.col("ts"))).alias("elapsed_after_s"))
    return Ledger(led.projects, led.tasks, frames, is_clean=True), out
