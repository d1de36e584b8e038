"""Hand-worked cases on a small ledger with known answers.

The ledger, command log and text values below are made up for these tests.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hourglass import schema as S
from hourglass import session
from hourglass.operators import reports, views
from hourglass.sources.ledger import read_ledger, read_table

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).astimezone(UTC)


PROJECTS = [(1, 1, "Acme"), (1, 2, "Home"), (2, 1, "Acme")]
TASKS = [(1, 1, 1, "build", False), (1, 2, 1, "support", True), (1, 3, 2, "garden", False),
         (1, 4, 2, "idle", False), (2, 1, 1, "build", False)]
FRAMES = [
    (1, 1, 1, "2024-01-30T09:00:00+00:00", "2024-01-30T11:00:00+00:00", 0),
    (1, 2, 2, "2024-01-31T23:00:00+00:00", "2024-02-01T01:00:00+00:00", 0),
    (1, 3, 1, "2024-02-01T09:00:00+00:00", "2024-02-01T10:30:00+00:00", 0),
    (1, 4, 2, "2024-02-02T09:00:00+00:00", "2024-02-02T09:07:30+00:00", 0),
    (1, 5, 1, "2024-02-02T13:00:00+00:00", "2024-02-02T14:00:00+00:00", 0),
    (1, 6, 2, "2024-03-01T09:00:00+00:00", "2024-03-01T10:00:00+00:00", 0),
    (1, 7, 3, "2024-02-03T10:00:00+00:00", "2024-02-03T11:00:00+00:00", 0),
    (1, 8, 3, "2024-03-02T08:00:00+00:00", None, 0),
    (2, 1, 1, "2024-02-02T07:00:00+09:00", "2024-02-02T08:00:00+09:00", 540),
]
AS_OF = "2024-03-02T08:30:00Z"


def _write(folder, name, rows, schema):
    arrow = pa.Table.from_pylist([dict(zip(schema.fieldNames(), r)) for r in rows],
                                 schema=pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields]))
    pq.write_table(arrow, os.path.join(folder, f"{name}.parquet"))


def _arrow_type(t):
    from pyspark.sql import types as T
    return {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
            T.BooleanType: pa.bool_(), T.TimestampType: pa.timestamp("us", tz="UTC")}[type(t)]


def _frame_rows(frames):
    out = []
    for owner, fid, tid, start, end, off in frames:
        out.append((owner, fid, tid, ts(start), off, ts(end) if end else None, off if end else None))
    return out


@pytest.fixture(scope="module")
def small(spark):
    session.prepare(spark)
    folder = tempfile.mkdtemp(prefix="small-ledger-")
    _write(folder, "projects", PROJECTS, S.PROJECTS)
    _write(folder, "tasks", TASKS, S.TASKS)
    _write(folder, "frames", _frame_rows(FRAMES), S.FRAMES)
    return read_ledger(spark, folder)


def _by(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_task_totals(small):
    got = _by(reports.task_totals(small, AS_OF), "owner_id", "task", "total_s")
    assert got == {(1, "build"): 16200, (1, "support"): 11250, (1, "garden"): 5400, (1, "idle"): 0,
                   (2, "build"): 3600}


def test_status(small):
    rows = {r["owner_id"]: r for r in reports.timer_status(small, AS_OF).collect()}
    assert rows[1]["running"] and rows[1]["task"] == "garden"
    assert (rows[1]["elapsed_s"], rows[1]["total_s"]) == (1800, 5400)
    assert not rows[2]["running"] and rows[2]["task"] is None


def test_period_log(small):
    log = reports.period_log(small, "2024-02-01", "2024-02-03")
    got = {(r["owner_id"], r["task"]): (r["task_s"], r["project_s"], r["total_s"]) for r in log.collect()}
    assert got == {(1, "support"): (7650, 16650, 16650), (1, "build"): (9000, 16650, 16650),
                   (2, "build"): (3600, 3600, 3600)}


def test_period_log_task_filter_keeps_project_subtotal(small):
    log = reports.period_log(small, "2024-02-01", "2024-02-03", task="BUI")
    got = {(r["owner_id"], r["task"]): (r["task_s"], r["project_s"], r["total_s"]) for r in log.collect()}
    assert got == {(1, "build"): (9000, 16650, 9000), (2, "build"): (3600, 3600, 3600)}


def test_monthly_reports(small):
    assert reports.monthly_report(small, "2024-01-01").count() == 0
    jan_all = _by(reports.monthly_report(small, "2024-01-01", all_monthly=True), "owner_id", "task", "total_s")
    assert jan_all == {(1, "build"): 7200}
    feb = _by(reports.monthly_report(small, "2024-02-01"), "owner_id", "task", "total_s")
    assert feb == {(1, "build"): 16200, (1, "support"): 450, (1, "garden"): 3600, (2, "build"): 3600}


def test_report_csv(small):
    lines = reports.report_csv_lines(reports.monthly_report(small, "2024-02-01"))
    owner1 = [r["line"] for r in lines.filter("owner_id = 1").orderBy("line_no").collect()]
    assert owner1 == [
        "Project,Task,Start,End,Total",
        "Acme,build,Tue Jan 30 2024,Fri Feb 02 2024,4.50",
        "Acme,support*,Wed Jan 31 2024,Fri Feb 02 2024,0.12",
        "Home,garden,Sat Feb 03 2024,Sat Feb 03 2024,1.00",
        "Total,,,,=SUM(E2:E4)",
    ]


def test_daily(small):
    daily = reports.daily_breakdown(small, "2024-02-01", "2024-02-04")
    days = {}
    for r in daily.collect():
        days[(r["owner_id"], r["day"].isoformat())] = (r["day_s"], r["range_s"])
    assert [days[(1, f"2024-02-0{d}")][0] for d in range(1, 5)] == [12600, 4050, 3600, 0]
    assert [days[(2, f"2024-02-0{d}")][0] for d in range(1, 5)] == [3600, 0, 0, 0]
    assert days[(1, "2024-02-01")][1] == 20250


def test_timeline(small):
    cells = reports.activity_timeline(small, "2024-02-01", "2024-02-04")
    got = {}
    for r in cells.orderBy("day").collect():
        got.setdefault((r["owner_id"], r["task"]), []).append(r["label"])
    assert got == {
        (1, "build"): ["start", "end", "weekend", "weekend"],
        (1, "support"): ["idle", "single", "weekend", "weekend"],
        (1, "garden"): ["idle", "idle", "single", "weekend"],
        (2, "build"): ["idle", "single", "weekend", "weekend"],
    }


def test_empty_spine_when_range_is_reversed(small):
    assert views.owner_days(small, "2024-02-05", "2024-02-01").count() == 0


COMMANDS = [  # owner 1 on 2024-02-05: seq, time, op, project, task, delta_s, switch, outcome
    (1, "09:00", "start", "Acme", "build", 0, True, "ok"),
    (2, "09:10", "start", "Acme", "build", 0, True, "already_running"),
    (3, "09:20", "shift", None, None, -300, None, "ok"),
    (4, "10:00", "start", "Acme", "support", -600, True, "ok"),
    (5, "10:30", "start", "Home", "garden", 0, False, "declined"),
    (6, "11:00", "stop", None, None, -300, None, "ok"),
    (7, "11:05", "stop", None, None, 0, None, "not_running"),
    (8, "12:00", "start", "Home", "new", 0, True, "ok"),
    (9, "12:10", "cancel", None, None, 0, None, "ok"),
    (10, "13:00", "start", "Nope", "x", 0, True, "project_missing"),
]
