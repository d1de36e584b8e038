"""Period reports over the clean ledger: totals, logs, monthly reports, daily
breakdowns, activity timelines and the timer status.

Each report adds up frames by task where they lie and only then joins the sums
with the task and project names, which also drops what belongs to no task; a task
with a huge share of all frames therefore costs no more than its rows.  Period
filters reach the Parquet scan through a necessary condition on the stored
instants.

Local times are ``instant + offset`` as wall-clock values; ``log``, ``report``
and ``timeline`` assign a frame to local dates while ``daily`` uses the UTC date
of the frame's end: each report keeps its own established date rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.labels import csv_field, day_label, hours_label, hours_text
from hourglass.functions.names import contains_pattern
from hourglass.functions.timecols import local_range_prefilter, seconds_between, with_time_columns
from hourglass.operators.views import as_date, as_instant, day_spine, index_frames, task_names
from hourglass.operators.scan import ordinal
from hourglass.session import cut
from hourglass.sources.ledger import OWNER, Ledger, counted_once, owners_with_projects

REPORT_COLUMNS = ["owner_id", "project_id", "project", "task_id", "task", "monthly", "start", "end", "total_s"]
LOG_COLUMNS = ["owner_id", "project_id", "project", "task_id", "task", "first_start", "last_end",
               "task_s", "project_s", "total_s"]


# ---------------------------------------------------------------- totals

def task_totals(ledger: Ledger, as_of: dt.datetime | str) -> DataFrame:
    """Lifetime seconds per task; a running frame counts up to ``as_of``; 0 without frames."""
    led = counted_once(ledger)
    now = F.lit(as_instant(as_of))
    sums = led.frames.groupBy(OWNER, "task_id").agg(
        F.sum(seconds_between(F.col("start_ts"), F.coalesce(F.col("end_ts"), now))).alias("total_s"))
    return (
        led.tasks.join(sums, [OWNER, "task_id"], "left")
        .select(OWNER, "task_id", "project_id", F.col("name").alias("task"),
                F.coalesce(F.col("total_s"), F.lit(0)).cast("long").alias("total_s"))
    )


def format_hours(ledger: Ledger, as_of: dt.datetime | str) -> DataFrame:
    """Task totals with the hours text shown in reports (e.g. '1.50h')."""
    return task_totals(ledger, as_of).select(OWNER, "task_id", "total_s", hours_label(F.col("total_s")).alias("hours"))


def frame_counts(ledger: Ledger) -> DataFrame:
    led = counted_once(ledger)
    counts = led.frames.groupBy(OWNER, "task_id").agg(F.count(F.lit(1)).alias("n_frames"))
    return (
        led.tasks.join(counts, [OWNER, "task_id"], "left")
        .select(OWNER, "task_id", F.coalesce(F.col("n_frames"), F.lit(0)).alias("n_frames"))
    )


def timer_status(ledger: Ledger, as_of: dt.datetime | str) -> DataFrame:
    """Per owner with a project: the running timer (lowest running frame id) or NULLs."""
    led = counted_once(ledger)
    now = F.lit(as_instant(as_of))
    running = (
        led.frames.filter(F.col("end_ts").isNull()).join(led.tasks.select(OWNER, "task_id"), [OWNER, "task_id"], "left_semi")
        .groupBy(OWNER)
        .agg(F.min_by(F.struct("task_id", "start_ts", "start_offset_min"), F.col("frame_id")).alias("r"))
        .select(OWNER, "r.task_id", "r.start_ts", "r.start_offset_min")
    )
    totals = led.frames.groupBy(OWNER, "task_id").agg(
        F.sum(seconds_between(F.col("start_ts"), F.coalesce(F.col("end_ts"), now))).alias("total_s"))
    detail = (
        running.join(task_names(led), [OWNER, "task_id"])
        .join(totals, [OWNER, "task_id"], "left")
        .select(OWNER, "project_id", "project", "task_id", "task",
                F.timestamp_add("MINUTE", F.col("start_offset_min"), F.col("start_ts"))
                .cast("timestamp_ntz").alias("start_local"),
                seconds_between(F.col("start_ts"), now).alias("elapsed_s"),
                F.col("total_s").cast("long").alias("total_s"))
    )
    return (
        owners_with_projects(led.projects).join(detail, OWNER, "left")
        .select(OWNER, F.col("task_id").isNotNull().alias("running"), "project_id", "project",
                "task_id", "task", "start_local", "elapsed_s", "total_s")
    )


# ---------------------------------------------------------------- log

def _period_frames(ledger: Ledger, start, end) -> tuple[Ledger, DataFrame]:
    pre = local_range_prefilter("end_ts", "end_offset_min", start, end)
    led = counted_once(ledger, pre & F.col("end_ts").isNotNull())
    frames = with_time_columns(led.frames)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("end_date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("end_date") < F.lit(as_date(end)))
    return led, frames.filter(cond)


def period_log(ledger: Ledger, start: dt.date | str | None, end: dt.date | str | None,
               project: str | None = None, task: str | None = None) -> DataFrame:
    """Seconds per task over closed frames with local end date in ``[start, end)``.

    ``project_s`` sums the project's tasks before the task-name filter;
    ``total_s`` sums the owner's rows that pass both name filters.
    """
    led, frames = _period_frames(ledger, start, end)
    per_task = frames.groupBy(OWNER, "task_id").agg(
        F.min("start_local").alias("first_start"),
        F.max("end_local").alias("last_end"),
        F.sum("dur_s").alias("task_s"),
    )
    named = per_task.join(task_names(led), [OWNER, "task_id"])
    named = named.withColumn("project_s", F.sum("task_s").over(Window.partitionBy(OWNER, "project_id")))
    kept = named.filter(contains_pattern(F.col("project"), project) & contains_pattern(F.col("task"), task))
    kept = kept.withColumn("total_s", F.sum("task_s").over(Window.partitionBy(OWNER)))
    return kept.select(*LOG_COLUMNS)


def period_log_frames(ledger: Ledger, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The frames behind each period-log task that lie inside ``[start, end]`` as UTC midnights.

    ``frame_index`` numbers all the task's frames, so the listing shows gaps.
    """
    led = counted_once(ledger)
    lo = F.lit(as_instant(dt.datetime.combine(as_date(start), dt.time())))
    hi = F.lit(as_instant(dt.datetime.combine(as_date(end), dt.time())))
    _, in_period = _period_frames(led, start, end)
    tasks = in_period.select(OWNER, "task_id").distinct().join(led.tasks.select(OWNER, "task_id"), [OWNER, "task_id"], "left_semi")
    inside = (F.col("start_ts") >= lo) & (F.col("end_ts").isNull() | (F.col("end_ts") <= hi))
    frames = index_frames(led.frames).filter(inside).join(tasks, [OWNER, "task_id"], "left_semi")
    return (
        with_time_columns(frames)
        .select(OWNER, "task_id", "frame_id", "frame_index", "start_local", "end_local", "dur_s")
    )


def log_statement(ledger: Ledger, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The period log in reading order: each owner's projects, their tasks, the tasks' frames, and the total.

    ``line_no`` counts an owner's lines from 1. Only task rows are numbered by owner; a frame's line follows
    from its task's line and its place in the task, so frames of one owner need not share a Spark task.
    """
    frames = cut(ordinal(period_log_frames(ledger, start, end), [OWNER, "task_id"], "frame_id", "place"))
    sizes = frames.groupBy(OWNER, "task_id").agg(F.count(F.lit(1)).alias("n_frames"))
    tasks = period_log(ledger, start, end).join(sizes, [OWNER, "task_id"], "left").fillna(0, ["n_frames"])
    in_project = Window.partitionBy(OWNER, "project_id").orderBy("first_start", "task_id")
    reading = Window.partitionBy(OWNER).orderBy(F.col("project").asc_nulls_first(), "project_id", "first_start", "task_id")
    opens = (F.row_number().over(in_project) == 1).cast("long")
    tasks = tasks.withColumn("opens_project", opens)
    last_line = F.sum(F.col("opens_project") + 1 + F.col("n_frames")).over(
        reading.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tasks = cut(tasks.withColumn("last_line", last_line).withColumn("task_line", F.col("last_line") - F.col("n_frames")))

    def lines(rows: DataFrame, level: str, line_no: F.Column, seconds: str, **given: str) -> DataFrame:
        kinds = {"project": "string", "task": "string", "frame_index": "int", "start": "timestamp_ntz", "end": "timestamp_ntz"}
        return rows.select(OWNER, line_no.cast("long").alias("line_no"), F.lit(level).alias("level"),
                           *[(F.col(given[c]) if c in given else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()],
                           F.col(seconds).cast("long").alias("seconds"))

    named = frames.join(tasks.select(OWNER, "task_id", "project", "task", "task_line"), [OWNER, "task_id"])
    totals = tasks.groupBy(OWNER).agg(F.max("last_line").alias("last_line"), F.first("total_s").alias("total_s"))
    return (
        lines(tasks.filter("opens_project = 1"), "project", F.col("task_line") - 1, "project_s", project="project")
        .unionByName(lines(tasks, "task", F.col("task_line"), "task_s", project="project", task="task",
                           start="first_start", end="last_end"))
        .unionByName(lines(named, "frame", F.col("task_line") + 1 + F.col("place"), "dur_s", project="project", task="task",
                           frame_index="frame_index", start="start_local", end="end_local"))
        .unionByName(lines(totals, "total", F.col("last_line") + 1, "total_s"))
    )


# ---------------------------------------------------------------- monthly report

def _month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    months, cur = [], dt.date(first.year, first.month, 1)
    while cur <= last:
        months.append(cur)
        cur = dt.date(cur.year + cur.month // 12, cur.month % 12 + 1, 1)
    return months


def _trunc_month(ts_col: str, minus_micro: bool = False) -> F.Column:
    col = F.col(ts_col)
    if minus_micro:
        col = F.timestamp_add("MICROSECOND", F.lit(-1), col)
    return F.trunc(F.to_date(col), "MM")


def monthly_reports(ledger: Ledger, first_month: dt.date | str, last_month: dt.date | str,
                    all_monthly: bool = False) -> DataFrame:
    """The monthly report of every month from ``first_month`` to ``last_month``.

    For month k with ``lo``/``hi`` the local midnights starting it and the next:
    an ordinary task is reported once, in the month holding its latest local end
    (strictly between lo and hi), with its lifetime start, end and seconds.  A
    monthly task (or every task with ``all_monthly``) also shows in each month
    where frames strictly inside it add up to more than 0 seconds; its start is
    the earliest local start among frames ending after lo, its end the latest
    local end before hi.

    All months come from one pass over the frames: they are aggregated per task
    and month bucket (plus one lifetime row per task), that small result is
    checkpointed, and prefix/suffix windows over each task's few months finish
    the job.
    """
    first, last = as_date(first_month), as_date(last_month)
    months = _month_starts(first, last)
    lo_first = months[0]
    before = dt.date(lo_first.year - (lo_first.month == 1), (lo_first.month - 2) % 12 + 1, 1)
    after_last = dt.date(months[-1].year + months[-1].month // 12, months[-1].month % 12 + 1, 1)

    led = counted_once(ledger)
    tasks = task_names(led)
    if all_monthly:
        tasks = tasks.withColumn("monthly", F.lit(True))
    # What a frame adds to depends on its months alone, so frames are first added up by them.
    frames = (
        with_time_columns(led.frames)
        .groupBy(OWNER, "task_id", _trunc_month("end_local").alias("ends_in"), _trunc_month("end_local", True).alias("lasts_into"),
                 _trunc_month("start_local", True).alias("starts_after"))
        .agg(F.min("start_local").alias("start_local"), F.max("end_local").alias("end_local"), F.sum("dur_s").alias("dur_s"))
        .join(tasks.select(OWNER, "task_id", "monthly"), [OWNER, "task_id"])
    )

    # Every such sum adds to its task's lifetime row (the sentinel bucket) and,
    # for monthly tasks, to the month buckets below:
    #   end_local > lo_k  <=>  k <= month(end_local - 1us)   (suffix minimum of starts)
    #   end_local < hi_k  <=>  month(end_local) <= k         (prefix maximum of ends)
    #   start_local > lo_k and end_local < hi_k
    #                     <=>  month(end_local) <= k <= month(start_local - 1us)   (sums)
    lifetime_bucket = F.lit(dt.date(1000, 1, 1))  # outside every clamped month bucket
    no_ts, no_long = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("long")

    def part(bucket, s=no_ts, e=no_ts, d=no_long, life=False):
        return F.struct(bucket.alias("bucket"), s.alias("s"), e.alias("e"), d.alias("d"), F.lit(life).alias("life"))

    k_lo = F.greatest(F.col("ends_in"), F.lit(first))
    k_hi = F.least(F.col("starts_after"), F.lit(last))
    month_parts = F.concat(
        F.array(part(F.least(F.col("lasts_into"), F.lit(after_last)), s=F.col("start_local")),
                part(F.greatest(F.col("ends_in"), F.lit(before)), e=F.col("end_local"))),
        F.transform(F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi, F.expr("INTERVAL 1 MONTH")))
                    .otherwise(F.array().cast("array<date>")),
                    lambda k: part(k, d=F.col("dur_s"))))
    known_end = F.col("ends_in").isNotNull() & F.col("starts_after").isNotNull()
    parts = F.concat(
        F.array(part(lifetime_bucket, F.col("start_local"), F.col("end_local"), F.col("dur_s"), life=True)),
        F.when(F.col("monthly") & known_end, month_parts).otherwise(F.array().cast(
            "array<struct<bucket:date,s:timestamp_ntz,e:timestamp_ntz,d:bigint,life:boolean>>")))
    c = F.col("c")
    life = c.getField("life")
    aggregated = cut(
        frames.select(OWNER, "task_id", F.explode(parts).alias("c"))
        .filter(life | c.getField("bucket").between(F.lit(before), F.lit(after_last)))
        .groupBy(OWNER, "task_id", c.getField("bucket").alias("bucket"))
        .agg(F.min(F.when(life, c.getField("s"))).alias("all_start"),
             F.max(F.when(life, c.getField("e"))).alias("all_end"),
             F.sum(F.when(life, c.getField("d"))).alias("all_total"),
             F.min(F.when(~life & (c.getField("bucket") >= F.lit(first)), c.getField("s"))).alias("b_start"),
             F.max(F.when(~life & (c.getField("bucket") <= F.lit(last)), c.getField("e"))).alias("b_end"),
             F.sum(F.when(~life, c.getField("d"))).alias("b_total")))
    is_life = F.col("bucket") == lifetime_bucket
    lifetime = aggregated.filter(is_life).select(
        OWNER, "task_id", "all_start", "all_end", F.coalesce(F.col("all_total"), F.lit(0)).cast("long").alias("all_total"))
    buckets = aggregated.filter(~is_life).select(OWNER, "task_id", "bucket", "b_start", "b_end", "b_total")

    # Month whose open interval (lo, hi) holds the latest end, if any.
    last_month_col = _trunc_month("all_end")
    lifetime = lifetime.withColumn(
        "end_month",
        F.when(F.col("all_end") > last_month_col.cast("timestamp_ntz"), last_month_col))
    base = lifetime.join(tasks, [OWNER, "task_id"])

    ordinary = base.filter(~F.col("monthly") & F.col("end_month").between(F.lit(first), F.lit(last))).select(
        F.col("end_month").alias("month"), OWNER, "project_id", "project", "task_id", "task", "monthly",
        F.col("all_start").alias("start"), F.col("all_end").alias("end"), F.col("all_total").alias("total_s"))

    grid_months = [before] + months + [after_last]
    grid = (
        base.filter(F.col("monthly")).select(OWNER, "task_id")
        .select(OWNER, "task_id", F.explode(F.array(*[F.lit(m) for m in grid_months])).alias("bucket"))
        .join(buckets, [OWNER, "task_id", "bucket"], "left")
    )
    per_task = Window.partitionBy(OWNER, "task_id").orderBy("bucket")
    grid = (
        grid.withColumn("start", F.min("b_start").over(per_task.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("end", F.max("b_end").over(per_task.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total_s", F.coalesce(F.col("b_total"), F.lit(0)).cast("long"))
        .filter(F.col("bucket").between(F.lit(first), F.lit(last)))
    )
    monthly = (
        grid.join(base, [OWNER, "task_id"])
        .filter((F.col("end_month") == F.col("bucket")) | (F.col("total_s") > 0))
        .select(F.col("bucket").alias("month"), OWNER, "project_id", "project", "task_id", "task", "monthly",
                "start", "end", "total_s")
    )
    return ordinary.unionByName(monthly)


def monthly_report(ledger: Ledger, month: dt.date | str, all_monthly: bool = False) -> DataFrame:
    return monthly_reports(ledger, month, month, all_monthly).select(*REPORT_COLUMNS)


def report_csv_lines(report: DataFrame) -> DataFrame:
    """Spreadsheet CSV lines of a monthly report, per owner: header, body, total formula.

    Body lines are ordered by project name (binary), start (NULL first) and
    task id; ``line_no`` counts from 1 at the header.
    """
    body = report.select(
        OWNER, "project", "start", "task_id",
        F.concat_ws(",",
                    csv_field(F.col("project")),
                    csv_field(F.concat(F.coalesce(F.col("task"), F.lit("")),
                                       F.when(F.col("monthly"), F.lit("*")).otherwise(F.lit("")))),
                    F.coalesce(day_label(F.col("start")), F.lit("")),
                    F.coalesce(day_label(F.col("end")), F.lit("")),
                    hours_text(F.col("total_s"))).alias("line"),
    )
    order = Window.partitionBy(OWNER).orderBy(F.col("project").asc_nulls_first(),
                                               F.col("start").asc_nulls_first(), "task_id")
    body = body.select(OWNER, (F.row_number().over(order) + 1).cast("int").alias("line_no"), "line")
    counts = body.groupBy(OWNER).agg(F.count(F.lit(1)).alias("n"))
    header = counts.select(OWNER, F.lit(1).alias("line_no"), F.lit("Project,Task,Start,End,Total").alias("line"))
    footer = counts.select(OWNER, (F.col("n") + 2).cast("int").alias("line_no"),
                           F.format_string("Total,,,,=SUM(E2:E%d)", F.col("n") + 1).alias("line"))
    return header.unionByName(body).unionByName(footer)


# ---------------------------------------------------------------- daily

def daily_breakdown(ledger: Ledger, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Seconds per owner, UTC end day and task over ``[start, end]``, empty days included."""
    lo, hi = as_date(start), as_date(end)
    lo_ts = as_instant(dt.datetime.combine(lo, dt.time()))
    hi_ts = as_instant(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time()))
    led = counted_once(ledger, (F.col("end_ts") >= F.lit(lo_ts)) & (F.col("end_ts") < F.lit(hi_ts)))
    per_task = (
        led.frames.withColumn("day", F.to_date("end_ts"))
        .groupBy(OWNER, "day", "task_id")
        .agg(F.sum(seconds_between(F.col("start_ts"), F.col("end_ts"))).alias("task_s"))
        .join(task_names(led), [OWNER, "task_id"])
        .withColumn("project_s", F.sum("task_s").over(Window.partitionBy(OWNER, "day", "project_id")))
        .withColumn("day_s", F.sum("task_s").over(Window.partitionBy(OWNER, "day")))
    )
    spine = day_spine(owners_with_projects(led.projects), lo, hi)
    rows = spine.join(per_task, [OWNER, "day"], "left").select(
        OWNER, "day", "project_id", "project", "task_id", "task",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("task_s", "project_s", "day_s")])
    return rows.withColumn("range_s", F.sum("task_s").over(Window.partitionBy(OWNER)))


# ---------------------------------------------------------------- timeline

def _active_day_sets(ledger: Ledger, start, end) -> tuple[Ledger, DataFrame]:
    """Per task active at least once in range: the set of its active days (bounded by the range)."""
    lo, hi = as_date(start), as_date(end)
    pre = local_range_prefilter("end_ts", "end_offset_min", lo, hi + dt.timedelta(days=1))
    led = counted_once(ledger, pre & F.col("end_ts").isNotNull())
    frames = with_time_columns(led.frames)
    same_day = (F.col("start_date") == F.col("end_date")) & F.col("end_date").between(F.lit(lo), F.lit(hi))
    sets = frames.filter(same_day).groupBy(OWNER, "task_id").agg(F.collect_set("end_date").alias("active"))
    return led, sets


def _label(active, day) -> F.Column:
    on = F.array_contains(active, day)
    prev = F.array_contains(active, F.date_sub(day, 1))
    nxt = F.array_contains(active, F.date_add(day, 1))
    weekend = F.dayofweek(day).isin(1, 7)
    return (
        F.when(on & prev & nxt, "middle")
        .when(on & prev, "end")
        .when(on & nxt, "start")
        .when(on, "single")
        .when(weekend, "weekend")
        .otherwise("idle")
    )


def activity_timeline(ledger: Ledger, start: dt.date | str, end: dt.date | str,
                      project: str | None = None, task: str | None = None) -> DataFrame:
    """Labels each active task's days of ``[start, end]``: single/start/middle/end, weekend or idle."""
    lo, hi = as_date(start), as_date(end)
    led, sets = _active_day_sets(ledger, lo, hi)
    named = sets.join(task_names(led), [OWNER, "task_id"])
    named = named.filter(contains_pattern(F.col("project"), project) & contains_pattern(F.col("task"), task))
    days = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))
    return (
        named.select(OWNER, "task_id", "project", "task", "active", F.explode(days).alias("day"))
        .select(OWNER, "task_id", "project", "task", "day", _label(F.col("active"), F.col("day")).alias("label"))
    )


def timeline_matrix(ledger: Ledger, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per active task with a ``d_yyyy_MM_dd`` label column per day of the range."""
    lo, hi = as_date(start), as_date(end)
    led, sets = _active_day_sets(ledger, lo, hi)
    named = sets.join(task_names(led), [OWNER, "task_id"])
    n_days = (hi - lo).days + 1
    day_cols = []
    for i in range(n_days):
        d = lo + dt.timedelta(days=i)
        day_cols.append(_label(F.col("active"), F.lit(d)).alias(d.strftime("d_%Y_%m_%d")))
    return named.select(OWNER, "task_id", "project", "task", *day_cols)
