"""Standard runs of the ledger views and reports over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` with fixed schemas and returns the report for all owners.  The
parameters of a run (period, name filters, ``as_of``) are the module defaults
below and can be overridden by keyword.  Runs that persist a result write it
to a fresh folder under the session's output root and return what they wrote,
read back, so the caller's actions do not recompute it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourglass import session
from hourglass.operators import overlaps, period_requests, reports, views
from hourglass.sources import ledger as L
from hourglass.sources import writers

# Default parameters of the standard runs.
PERIOD = ("2024-02-01", "2024-03-01")          # half-open log period
PERIOD_DAYS = ("2024-02-01", "2024-02-29")     # inclusive day range
PERIOD_INSTANTS = ("2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z")
REPORT_MONTH = "2024-02-01"
HISTORY_MONTHS = ("2023-07-01", "2024-06-01")
SNAPSHOT = "2024-07-01T00:00:00Z"              # as_of of the ledger snapshot
PROJECT_PATTERN = "la"
TASK_PATTERN = "es"


def _ledger(spark: SparkSession, tables_dir: str) -> L.Ledger:
    session.prepare(spark)
    return L.read_ledger(spark, tables_dir)


def frame_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.frame_time_columns(_ledger(spark, tables_dir))


def format_hours(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT) -> DataFrame:
    return reports.format_hours(_ledger(spark, tables_dir), as_of)


def filter_by_name(spark: SparkSession, tables_dir: str, project: str = PROJECT_PATTERN,
                   task: str = TASK_PATTERN) -> DataFrame:
    return views.filter_by_name(_ledger(spark, tables_dir), project, task)


def ended_between(spark: SparkSession, tables_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return views.ended_between(_ledger(spark, tables_dir), start, end)


def contained_in(spark: SparkSession, tables_dir: str, start: str = PERIOD_INSTANTS[0],
                 end: str = PERIOD_INSTANTS[1]) -> DataFrame:
    return views.contained_in(_ledger(spark, tables_dir), start, end)


def day_spine(spark: SparkSession, tables_dir: str, start: str = PERIOD_DAYS[0],
              end: str = PERIOD_DAYS[1]) -> DataFrame:
    return views.owner_days(_ledger(spark, tables_dir), start, end)


def frames_by_day(spark: SparkSession, tables_dir: str, start: str = PERIOD_DAYS[0],
                  end: str = PERIOD_DAYS[1]) -> DataFrame:
    return views.frames_by_day(_ledger(spark, tables_dir), start, end)


def activity_days(spark: SparkSession, tables_dir: str, start: str = PERIOD_DAYS[0],
                  end: str = PERIOD_DAYS[1]) -> DataFrame:
    return views.activity_days(_ledger(spark, tables_dir), start, end)


def period_log(spark: SparkSession, tables_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return reports.period_log(_ledger(spark, tables_dir), start, end)


def period_log_filtered(spark: SparkSession, tables_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                        project: str = PROJECT_PATTERN, task: str = TASK_PATTERN) -> DataFrame:
    return reports.period_log(_ledger(spark, tables_dir), start, end, project, task)


def period_log_frames(spark: SparkSession, tables_dir: str, start: str = PERIOD[0],
                      end: str = PERIOD[1]) -> DataFrame:
    return reports.period_log_frames(_ledger(spark, tables_dir), start, end)


def log_statement(spark: SparkSession, tables_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return reports.log_statement(_ledger(spark, tables_dir), start, end)


def monthly_report(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return reports.monthly_report(_ledger(spark, tables_dir), month)


def monthly_report_all_monthly(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return reports.monthly_report(_ledger(spark, tables_dir), month, all_monthly=True)


def report_history(spark: SparkSession, tables_dir: str, first: str = HISTORY_MONTHS[0],
                   last: str = HISTORY_MONTHS[1]) -> DataFrame:
    return reports.monthly_reports(_ledger(spark, tables_dir), first, last)


def monthly_report_csv(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH,
                       out: str | None = None) -> DataFrame:
    """CSV lines of each owner's monthly report; also writes one CSV file per owner."""
    lines = reports.report_csv_lines(reports.monthly_report(_ledger(spark, tables_dir), month))
    path = out or session.new_output_path(spark, "monthly_report_csv")
    staged = os.path.join(path, "lines")
    writers.write_table(lines, staged)
    written = spark.read.parquet(staged)
    writers.write_lines_per_owner(written, os.path.join(path, "csv"))
    return written


def daily_breakdown(spark: SparkSession, tables_dir: str, start: str = PERIOD_DAYS[0],
                    end: str = PERIOD_DAYS[1]) -> DataFrame:
    return reports.daily_breakdown(_ledger(spark, tables_dir), start, end)


def activity_timeline(spark: SparkSession, tables_dir: str, start: str = PERIOD_DAYS[0],
                      end: str = PERIOD_DAYS[1]) -> DataFrame:
    return reports.activity_timeline(_ledger(spark, tables_dir), start, end)


def timeline_matrix(spark: SparkSession, tables_dir: str, start: str = PERIOD_DAYS[0],
                    end: str = PERIOD_DAYS[1]) -> DataFrame:
    return reports.timeline_matrix(_ledger(spark, tables_dir), start, end)


def timer_status(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT) -> DataFrame:
    return reports.timer_status(_ledger(spark, tables_dir), as_of)


def task_totals(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT) -> DataFrame:
    return reports.task_totals(_ledger(spark, tables_dir), as_of)


def frame_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.frame_counts(_ledger(spark, tables_dir))


def list_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.list_projects(_ledger(spark, tables_dir))


def list_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.list_tasks(_ledger(spark, tables_dir))


def index_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.indexed_frames(_ledger(spark, tables_dir))


def enrich_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.enrich_frames(_ledger(spark, tables_dir))


def open_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.open_frames(_ledger(spark, tables_dir))


def closed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.closed_frames(_ledger(spark, tables_dir))


def validate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.validate_ledger(_ledger(spark, tables_dir))


def clean_ledger(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes the clean ledger (NULL monthly as false) and returns its frames."""
    path = out or session.new_output_path(spark, "clean_ledger")
    writers.write_ledger(L.clean(_ledger(spark, tables_dir)), path)
    return writers.read_written_ledger(spark, path).frames


def write_ledger_partitioned(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes the clean ledger with frames partitioned by UTC end month; returns the frames read back."""
    path = out or session.new_output_path(spark, "ledger_by_end_month")
    writers.write_ledger(L.clean(_ledger(spark, tables_dir)), path, partition_frames=True)
    frames = writers.read_written_ledger(spark, path, partitioned=True).frames
    return frames.select(*[c for c in frames.columns])


def cascade_orphans(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Counts orphans per owner and writes the ledger without them."""
    led = _ledger(spark, tables_dir)
    path = out or session.new_output_path(spark, "cascade_orphans")
    writers.write_ledger(L.clean(led), path)
    return views.cascade_orphans(led)


def prune_empty_tasks(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Finds tasks without frames and writes the tasks table without them."""
    led = _ledger(spark, tables_dir)
    empty = views.empty_tasks(led)
    path = out or session.new_output_path(spark, "prune_empty_tasks")
    kept = L.valid_tasks(led.projects, led.tasks).join(empty.select(L.OWNER, "task_id"),
                                                       [L.OWNER, "task_id"], "left_anti")
    writers.write_table(kept, os.path.join(path, "tasks"))
    return empty


def double_booked_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds per owner, UTC day and task that are booked more than once."""
    return overlaps.double_booked_time(_ledger(spark, tables_dir))


def answer_period_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers every row of ``period_requests`` for its owner (see ``operators.period_requests``)."""
    return period_requests.answer(_ledger(spark, tables_dir), L.read_table(spark, tables_dir, "period_requests"))


def period_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of every report that ``period_requests`` asks for, in reading order."""
    return period_requests.answer_in_full(_ledger(spark, tables_dir), L.read_table(spark, tables_dir, "period_requests"))


def timeline_with_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day labels for every timeline request of ``period_requests``."""
    return period_requests.timelines(_ledger(spark, tables_dir), L.read_table(spark, tables_dir, "period_requests"))
