"""Answering a table of report requests in bulk.

Each request names an owner, a report kind (log, report, daily, timeline),
shorthand bounds resolved against its own ``as_of``, and optional name
filters.  Rather than running one report per request, the frames of the owners
that ask are added up once per task and day, and all requests are answered from
these sums, which they meet by owner and day.  The work grows with the data and
the number of requests, not with their product.

Per request: ``status`` (``missing_from``, ``missing_month``, ``bad_from``,
``bad_to``, ``bad_month`` or ``ok``), the effective bounds, and for ``ok``
requests ``n_rows`` (rows of that report), ``seconds`` (summed task seconds
for log, total seconds for report, the range total for daily) and
``active_cells`` (timeline labels other than weekend and idle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.names import contains_pattern
from hourglass.functions.periods import resolve_date, resolve_month
from hourglass.functions.timecols import with_time_columns
from hourglass.operators.views import task_names
from hourglass.session import cut
from hourglass.sources.ledger import OWNER, Ledger, counted_once


def resolved_requests(requests: DataFrame) -> DataFrame:
    as_of = F.col("as_of")
    from_date, from_bad = resolve_date(F.col("from_text"), as_of)
    to_date, to_bad = resolve_date(F.col("to_text"), as_of)
    month, _, month_bad = resolve_month(F.col("month_text"), as_of)
    req = requests.select("*", from_date.alias("from_date"), from_bad.alias("from_bad"),
                          to_date.alias("to_date_raw"), to_bad.alias("to_bad"),
                          month.alias("month"), month_bad.alias("month_bad"))
    ranged = F.col("kind").isin("log", "daily", "timeline")
    req = req.withColumn("to_date", F.when(ranged & F.col("to_text").isNull(), F.to_date(as_of))
                         .otherwise(F.col("to_date_raw")))
    status = (
        F.when(F.col("kind").isin("daily", "timeline") & F.col("from_text").isNull(), "missing_from")
        .when((F.col("kind") == "report") & F.col("month_text").isNull(), "missing_month")
        .when(F.col("from_bad"), "bad_from")
        .when(F.col("to_bad"), "bad_to")
        .when((F.col("kind") == "report") & F.col("month_bad"), "bad_month")
        .otherwise("ok"))
    return req.withColumn("status", status)


def _day_sums(led: Ledger, req: DataFrame) -> DataFrame:
    """Frames of the owners with ok requests, added up by task and by all that a report tells frames apart by.

    ``day`` is the local end day, ``utc_day`` the one in UTC, both NULL for running frames; ``one_day`` says whether
    frames began on the local day they ended, ``at_midnight`` whether they ended as it began; ``starts_after`` is the
    first of the last month whose start lies before theirs.
    """
    asking = req.filter(F.col("status") == "ok").select(OWNER).distinct()
    frames = with_time_columns(led.frames.join(asking, OWNER, "left_semi"))
    before_start = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("start_local"))
    return cut(frames.groupBy(
        OWNER, "task_id", F.col("end_date").alias("day"), F.col("end_date_utc").alias("utc_day"),
        (F.col("start_date") == F.col("end_date")).alias("one_day"),
        (F.col("end_local") == F.col("end_date").cast("timestamp_ntz")).alias("at_midnight"), _month_of(before_start).alias("starts_after"))
        .agg(F.sum("dur_s").alias("s"), F.min("start_local").alias("start_local"), F.max("end_local").alias("end_local"))
        .join(led.tasks.select(OWNER, "task_id"), [OWNER, "task_id"], "left_semi"))


def _month_of(time: Column) -> Column:
    return F.trunc(F.to_date(time), "MM")


def _log_answers(led: Ledger, req: DataFrame, sums: DataFrame) -> DataFrame:
    logs = req.filter((F.col("status") == "ok") & (F.col("kind") == "log")).select(
        "request_id", OWNER, "from_date", "to_date", "project", "task")
    per_day = sums.groupBy(OWNER, "task_id", "day").agg(F.sum("s").alias("s"))
    in_range = (F.col("from_date").isNull() | (F.col("day") >= F.col("from_date"))) & (F.col("day") < F.col("to_date"))
    per_task = (logs.join(per_day, OWNER).filter(in_range)
                .groupBy("request_id", OWNER, "task_id").agg(F.sum("s").alias("task_s"))
                .join(logs.select("request_id", F.col("project").alias("p_pat"), F.col("task").alias("t_pat")),
                      "request_id")
                .join(task_names(led), [OWNER, "task_id"])
                .filter(contains_pattern(F.col("project"), F.col("p_pat"))
                        & contains_pattern(F.col("task"), F.col("t_pat"))))
    return per_task.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.sum("task_s").cast("long").alias("seconds"))


def _days(req: DataFrame) -> DataFrame:
    """One row per request and day of its inclusive range (none when from > to)."""
    return req.select("*", F.explode(F.when(F.col("from_date") <= F.col("to_date"),
                                            F.sequence("from_date", "to_date", F.expr("INTERVAL 1 DAY")))
                                     .otherwise(F.array().cast("array<date>"))).alias("day"))


def _daily_answers(led: Ledger, req: DataFrame, sums: DataFrame) -> DataFrame:
    daily = req.filter((F.col("status") == "ok") & (F.col("kind") == "daily")).select(
        "request_id", OWNER, "from_date", "to_date").join(
        led.projects.select(OWNER).distinct(), OWNER, "left_semi")  # owners without a project have no report
    per_day = (sums.groupBy(OWNER, F.col("utc_day").alias("day"), "task_id").agg(F.sum("s").alias("s"))
               .groupBy(OWNER, "day").agg(F.count(F.lit(1)).alias("n_tasks"), F.sum("s").alias("day_s")))
    days = _days(daily).join(per_day, [OWNER, "day"], "left")
    return days.groupBy("request_id").agg(
        F.sum(F.greatest(F.coalesce(F.col("n_tasks"), F.lit(0)), F.lit(1))).cast("long").alias("n_rows"),
        F.coalesce(F.sum("day_s"), F.lit(0)).cast("long").alias("seconds"))


def _active_cells(led: Ledger, req: DataFrame, sums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ok timeline requests, the active days in their ranges of the tasks that match their patterns)."""
    timeline = req.filter((F.col("status") == "ok") & (F.col("kind") == "timeline")).select(
        "request_id", OWNER, "from_date", "to_date", F.col("project").alias("p_pat"), F.col("task").alias("t_pat"))
    active = sums.filter("one_day").select(OWNER, "task_id", "day").distinct()
    cells = (_days(timeline).join(active, [OWNER, "day"])
             .join(task_names(led), [OWNER, "task_id"])
             .filter(contains_pattern(F.col("project"), F.col("p_pat"))
                     & contains_pattern(F.col("task"), F.col("t_pat"))))
    return timeline, cells


def _timeline_answers(led: Ledger, req: DataFrame, sums: DataFrame) -> DataFrame:
    timeline, cells = _active_cells(led, req, sums)
    per_request = cells.groupBy("request_id").agg(
        F.countDistinct("task_id").alias("n_tasks"), F.count(F.lit(1)).alias("active_cells"))
    n_days = F.datediff("to_date", "from_date") + 1
    return (timeline.select("request_id", F.greatest(n_days, F.lit(0)).alias("n_days"))
            .join(per_request, "request_id")
            .select("request_id", (F.col("n_tasks") * F.col("n_days")).cast("long").alias("n_rows"),
                    F.col("active_cells").cast("long").alias("active_cells")))


def timelines(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """The activity timelines that ok timeline requests ask for: a label per request, matching task and day.

    Labels are those of ``reports.activity_timeline`` for the request's own range and patterns.
    """
    led, req = counted_once(ledger), cut(resolved_requests(requests).filter("kind = 'timeline'"))
    return _timeline_rows(led, req, _day_sums(led, req))


def _timeline_rows(led: Ledger, req: DataFrame, sums: DataFrame) -> DataFrame:
    _, cells = _active_cells(led, req, sums)
    cells = cut(cells.select("request_id", OWNER, "task_id", "project", "task", "from_date", "to_date", "day"))
    by_day = Window.partitionBy("request_id", "task_id").orderBy("day")
    after = F.coalesce(F.lag("day").over(by_day) == F.date_sub("day", 1), F.lit(False))
    before = F.coalesce(F.lead("day").over(by_day) == F.date_add("day", 1), F.lit(False))
    active = cells.select("request_id", "task_id", "day", F.when(after & before, "middle").when(after, "end")
                          .when(before, "start").otherwise("single").alias("active_label"))
    tasks = cells.drop("day").distinct()
    rest = F.when(F.dayofweek("day").isin(1, 7), "weekend").otherwise("idle")
    return (_days(tasks).join(active, ["request_id", "task_id", "day"], "left")
            .select("request_id", OWNER, "task_id", "project", "task", "day",
                    F.coalesce("active_label", rest).alias("label")))


def _report_answers(led: Ledger, req: DataFrame, sums: DataFrame) -> DataFrame:
    """Only months in which a task has frames can have rows, so requests meet those and no others.

    A task counts in the month of its latest end; monthly tasks count with the frames strictly inside a month.
    """
    wanted = req.filter((F.col("status") == "ok") & (F.col("kind") == "report")).select(
        "request_id", OWNER, "month", F.coalesce(F.col("monthly"), F.lit(False)).alias("all_monthly"))
    latest = sums.groupBy(OWNER, "task_id").agg(F.max("end_local").alias("end"), F.sum("s").alias("all_s"))
    latest = latest.filter(F.col("end") > _month_of(F.col("end")).cast("timestamp_ntz")).select(
        OWNER, "task_id", _month_of(F.col("end")).alias("month"), "all_s")
    # A frame whose end lies before its start is inside every month between them.
    first, last = F.trunc("day", "MM"), F.col("starts_after")
    inside = (sums.select(OWNER, "task_id", "s", F.explode(
        F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))).alias("month"))
        .groupBy(OWNER, "task_id", "month").agg(F.sum("s").alias("inside_s")))

    as_monthly = F.col("all_monthly") | F.col("monthly")
    ends_here = F.col("all_s").isNotNull()
    rows = (latest.join(inside, [OWNER, "task_id", "month"], "full")
            .join(led.tasks.select(OWNER, "task_id", "monthly"), [OWNER, "task_id"])
            .join(wanted, [OWNER, "month"])
            .filter(ends_here | (as_monthly & (F.col("inside_s") > 0))))
    total = F.when(as_monthly, F.coalesce(F.col("inside_s"), F.lit(0))).otherwise(F.col("all_s"))
    return rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(total).cast("long").alias("seconds"))


def _log_rows(led: Ledger, req: DataFrame, sums: DataFrame) -> DataFrame:
    wanted = req.filter("status = 'ok' AND kind = 'log'").select(
        "request_id", OWNER, "from_date", "to_date", F.col("project").alias("p_pat"), F.col("task").alias("t_pat"))
    in_range = (F.col("from_date").isNull() | (F.col("day") >= F.col("from_date"))) & (F.col("day") < F.col("to_date"))
    per_task = (wanted.join(sums, OWNER).filter(in_range).groupBy("request_id", OWNER, "task_id", "p_pat", "t_pat")
                .agg(F.min("start_local").alias("start"), F.max("end_local").alias("end"), F.sum("s").alias("seconds")))
    return (per_task.join(task_names(led), [OWNER, "task_id"])
            .filter(contains_pattern(F.col("project"), F.col("p_pat")) & contains_pattern(F.col("task"), F.col("t_pat"))))


def _report_rows(led: Ledger, req: DataFrame, sums: DataFrame) -> DataFrame:
    """A task's whole history in the month it ends in; for monthly tasks, what lies inside the month."""
    wanted = req.filter("status = 'ok' AND kind = 'report'").select(
        "request_id", OWNER, F.col("month").alias("lo"), F.coalesce("monthly", F.lit(False)).alias("all_monthly"))
    at_first = F.coalesce(F.col("at_midnight") & (F.col("day") == F.trunc("day", "MM")), F.lit(False))
    by_month = (sums.groupBy(OWNER, "task_id", F.trunc("day", "MM").alias("month"), at_first.alias("at_first"), "starts_after")
                .agg(F.min("start_local").alias("start_local"), F.max("end_local").alias("end_local"), F.sum("s").alias("s")))
    ends_after_lo = (F.col("month") > F.col("lo")) | ((F.col("month") == F.col("lo")) & ~F.col("at_first"))
    ends_before_hi = F.col("month") <= F.col("lo")
    inside = ends_before_hi & (F.col("starts_after") >= F.col("lo"))
    per_task = wanted.join(by_month, OWNER).groupBy("request_id", OWNER, "task_id", "lo", "all_monthly").agg(
        F.min("start_local").alias("all_start"), F.max("end_local").alias("all_end"), F.sum("s").alias("all_s"),
        F.min(F.when(ends_after_lo, F.col("start_local"))).alias("month_start"),
        F.max(F.when(ends_before_hi, F.col("end_local"))).alias("month_end"), F.sum(F.when(inside, F.col("s"))).alias("month_s"))
    as_monthly = F.col("all_monthly") | F.col("monthly")
    last_month = _month_of(F.col("all_end"))
    ends_here = (last_month == F.col("lo")) & (F.col("all_end") > last_month.cast("timestamp_ntz"))

    def shown(monthly: str, ever: str) -> Column:
        return F.when(as_monthly, F.col(monthly)).otherwise(F.col(ever))

    return (per_task.join(task_names(led), [OWNER, "task_id"]).filter(ends_here | (as_monthly & (F.col("month_s") > 0)))
            .select("*", shown("month_start", "all_start").alias("start"), shown("month_end", "all_end").alias("end"),
                    F.coalesce(shown("month_s", "all_s"), F.lit(0)).alias("seconds")))


def _daily_rows(led: Ledger, req: DataFrame, sums: DataFrame) -> DataFrame:
    wanted = req.filter("status = 'ok' AND kind = 'daily'").select("request_id", OWNER, "from_date", "to_date").join(
        led.projects.select(OWNER).distinct(), OWNER, "left_semi")
    per_task = (sums.groupBy(OWNER, F.col("utc_day").alias("day"), "task_id").agg(F.sum("s").alias("s"))
                .join(task_names(led), [OWNER, "task_id"]))
    return _days(wanted).join(per_task, [OWNER, "day"], "left").withColumn("seconds", F.coalesce("s", F.lit(0)))


def answer_in_full(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """The rows of every ok request's report, numbered in reading order from 1.

    Logs and monthly reports read by project, then by start; daily breakdowns by day, then task; timelines by task,
    then day. What a kind of report doesn't have is NULL.
    """
    led = counted_once(ledger)
    req = cut(resolved_requests(requests))
    sums = _day_sums(led, req)
    columns = {"day": "date", "project": "string", "task_id": "long", "task": "string", "start": "timestamp_ntz",
               "end": "timestamp_ntz", "seconds": "long", "label": "string"}

    def lines(rows: DataFrame, *order: Column | str) -> DataFrame:
        line_no = F.row_number().over(Window.partitionBy("request_id").orderBy(*order)).cast("long")
        return rows.select("request_id", line_no.alias("line_no"), *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()])

    by_project, by_start = F.col("project").asc_nulls_first(), F.col("start").asc_nulls_first()
    return (lines(_log_rows(led, req, sums), by_project, "project_id", "start", "task_id")
            .unionByName(lines(_report_rows(led, req, sums), by_project, by_start, "task_id"))
            .unionByName(lines(_daily_rows(led, req, sums), "day", "task_id"))
            .unionByName(lines(_timeline_rows(led, req, sums), "task_id", "day")))


def answer(ledger: Ledger, requests: DataFrame) -> DataFrame:
    led = counted_once(ledger)
    req = cut(resolved_requests(requests))  # its long expressions are needed by every kind of report
    sums = _day_sums(led, req)
    ok = F.col("status") == "ok"
    answers = (_log_answers(led, req, sums).withColumn("active_cells", F.lit(None).cast("long"))
               .unionByName(_daily_answers(led, req, sums).withColumn("active_cells", F.lit(None).cast("long")))
               .unionByName(_timeline_answers(led, req, sums).withColumn("seconds", F.lit(None).cast("long")))
               .unionByName(_report_answers(led, req, sums).withColumn("active_cells", F.lit(None).cast("long"))))
    out = req.join(answers, "request_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "request_id", OWNER, "kind", "status", "from_date", "to_date",
        F.when(ok, F.coalesce(F.col("n_rows"), zero)).alias("n_rows"),
        F.when(ok & (F.col("kind") != "timeline"), F.coalesce(F.col("seconds"), zero)).alias("seconds"),
        F.when(ok & (F.col("kind") == "timeline"), F.coalesce(F.col("active_cells"), zero)).alias("active_cells"))
