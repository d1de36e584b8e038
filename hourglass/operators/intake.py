"""Checks and normalisation of the logs that feed the ledger.

Command logs, timesheets and report requests arrive as typed-in text.  These
jobs validate and resolve them in bulk with built-in column expressions; bad
input becomes a flag or a reason, never an exception.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions.durations import with_duration
from hourglass.functions.periods import resolve_date, resolve_month
from hourglass.sources.ledger import OWNER

KNOWN_OPS = ("start", "stop", "cancel", "shift")
LATE_AFTER_S = 72 * 3600


def op_name(col: Column) -> Column:
    """The operation as compared: trimmed and lower-cased."""
    return F.lower(F.trim(col))


def is_late(recv_ts: Column, ts: Column, limit_s: int = LATE_AFTER_S) -> Column:
    return (F.unix_micros(recv_ts) - F.unix_micros(ts)) > F.lit(limit_s * 1_000_000)


def missing_name(col: Column) -> Column:
    return col.isNull() | (col == "")


def command_checks(commands: DataFrame) -> DataFrame:
    """One row per (owner_id, seq) with its copy count and flags."""
    per_key = commands.groupBy(OWNER, "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("op").alias("op"), F.first("ts").alias("ts"), F.first("recv_ts").alias("recv_ts"),
        F.first("project").alias("project"), F.first("task").alias("task"),
    )
    checked = per_key.select(
        OWNER, "seq", "copies",
        (~F.coalesce(op_name(F.col("op")).isin(*KNOWN_OPS), F.lit(False))).alias("bad_op"),
        F.coalesce(is_late(F.col("recv_ts"), F.col("ts")), F.lit(False)).alias("late"),
        ((op_name(F.col("op")) == "start") & (missing_name(F.col("project")) | missing_name(F.col("task"))))
        .alias("missing_name"),
    )
    return checked.withColumn("missing_name", F.coalesce(F.col("missing_name"), F.lit(False)))


def command_problems(commands: DataFrame) -> DataFrame:
    checks = command_checks(commands)
    return checks.filter((F.col("copies") > 1) | F.col("bad_op") | F.col("late") | F.col("missing_name"))


def clean_commands(commands: DataFrame) -> DataFrame:
    """One row per key, known operation, not late; ``op`` normalised."""
    once = commands.dropDuplicates([OWNER, "seq"])
    known = op_name(F.col("op")).isin(*KNOWN_OPS)
    late = is_late(F.col("recv_ts"), F.col("ts"))
    return once.filter(known & ~late).withColumn("op", op_name(F.col("op")))


def refused_commands(commands: DataFrame) -> DataFrame:
    """The keys that ``clean_commands`` leaves out, once each, with all their columns and the reasons."""
    reasons = command_checks(commands).filter(F.col("bad_op") | F.col("late"))
    return commands.dropDuplicates([OWNER, "seq"]).join(reasons, [OWNER, "seq"])


def lowest_project_ids(projects: DataFrame) -> DataFrame:
    """Exact project name -> lowest project id, per owner."""
    return (projects.filter(F.col("name").isNotNull())
            .groupBy(OWNER, "name").agg(F.min("project_id").alias("project_id")))


def lowest_task_ids(tasks: DataFrame) -> DataFrame:
    """Exact (project, task name) -> lowest task id, per owner."""
    return (tasks.filter(F.col("name").isNotNull())
            .groupBy(OWNER, "project_id", "name").agg(F.min("task_id").alias("task_id")))


def resolve_start_names(projects: DataFrame, tasks: DataFrame, commands: DataFrame) -> DataFrame:
    """Start commands with the ids their typed names resolve to, and the outcome."""
    starts = commands.dropDuplicates([OWNER, "seq"]).filter(op_name(F.col("op")) == "start")
    p_ids = lowest_project_ids(projects).withColumnRenamed("name", "project")
    t_ids = lowest_task_ids(tasks).withColumnRenamed("name", "task")
    resolved = (
        starts.select(OWNER, "seq", "project", "task")
        .join(p_ids, [OWNER, "project"], "left")
        .join(t_ids, [OWNER, "project_id", "task"], "left")
    )
    outcome = (F.when(F.col("project_id").isNull(), "project_missing")
               .when(F.col("task_id").isNull(), "task_missing").otherwise("ok"))
    return resolved.select(OWNER, "seq", "project_id", "task_id", outcome.alias("outcome"))


def timesheet_durations(timesheet: DataFrame) -> DataFrame:
    """Per distinct entry: duration and shift in microseconds and whether the duration is valid."""
    entries = timesheet.dropDuplicates(["entry_id"])
    parsed = with_duration(entries, "duration", "duration_us", "duration_ok")
    parsed = with_duration(parsed, "shift", "shift_us")
    return parsed.select("entry_id", "duration_us", "duration_ok", "shift_us")


def request_dates(requests: DataFrame) -> DataFrame:
    """Each request's resolved period bounds and whether the text was rejected."""
    as_of = F.col("as_of")
    from_date, from_bad = resolve_date(F.col("from_text"), as_of)
    to_date, to_bad = resolve_date(F.col("to_text"), as_of)
    return requests.select("request_id", from_date.alias("from_date"), from_bad.alias("from_bad"),
                           to_date.alias("to_date"), to_bad.alias("to_bad"))


def request_months(requests: DataFrame) -> DataFrame:
    """Resolved months of the ``report`` requests."""
    start, end, bad = resolve_month(F.col("month_text"), F.col("as_of"))
    return (requests.filter(F.col("kind") == "report")
            .select("request_id", start.alias("month_start"), end.alias("month_end"), bad.alias("bad")))
