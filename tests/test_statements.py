"""Statements, timelines and receipts equal ones put together row by row in plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hourglass import session
from hourglass.operators import period_requests, reports
from hourglass.sources.ledger import Ledger, clean, read_ledger, read_table
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_log_statement_reads_like_the_log(spark, scale):
    session.prepare(spark)
    ledger = read_ledger(spark, data_dir(scale))
    period = ("2024-02-01", "2024-03-01")
    log, frames = defaultdict(list), defaultdict(list)
    for r in reports.period_log(ledger, *period).collect():
        log[r.owner_id].append(r)
    for r in reports.period_log_frames(ledger, *period).collect():
        frames[r.owner_id, r.task_id].append(r)
    expected = []
    for owner, tasks in log.items():
        tasks.sort(key=lambda r: (r.project is not None, r.project or "", r.project_id, r.first_start, r.task_id))
        lines, last = [], None
        for t in tasks:
            if t.project_id != last:
                lines.append(("project", t.project, None, None, None, None, t.project_s))
            last = t.project_id
            lines.append(("task", t.project, t.task, None, t.first_start, t.last_end, t.task_s))
            lines += [("frame", t.project, t.task, f.frame_index, f.start_local, f.end_local, f.dur_s)
                      for f in sorted(frames[owner, t.task_id], key=lambda f: f.frame_index)]
        lines.append(("total", None, None, None, None, None, tasks[0].total_s))
        expected += [(owner, k, *line) for k, line in enumerate(lines, 1)]
    made = [tuple(r) for r in reports.log_statement(ledger, *period).collect()]
    assert made and sorted(made, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


@pytest.mark.parametrize("scale", SCALES)
def test_timelines_match_single_reports(spark, scale):
    session.prepare(spark)
    ledger = read_ledger(spark, data_dir(scale))
    requests = read_table(spark, data_dir(scale), "period_requests")
    made = defaultdict(set)
    for r in period_requests.timelines(ledger, requests).collect():
        made[r.request_id].add(tuple(r)[1:])
    answers = {r.request_id: r for r in period_requests.answer(ledger, requests).filter("kind = 'timeline' AND status = 'ok'").collect()}
    assert made and {k: len(v) for k, v in made.items()} == {k: r.n_rows for k, r in answers.items() if r.n_rows}
    asked = {r.request_id: r for r in requests.collect()}
    for k in sorted(made)[:6]:
        own = F.col("owner_id") == answers[k].owner_id
        single = Ledger(ledger.projects.filter(own), ledger.tasks.filter(own), ledger.frames.filter(own))
        report = reports.activity_timeline(single, answers[k].from_date, answers[k].to_date, asked[k].project, asked[k].task)
        assert made[k] == {tuple(r) for r in report.collect()}
