"""Bulk answers equal running each request's report on its own."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hourglass import session
from hourglass.operators import period_requests, reports
from hourglass.sources.ledger import Ledger, read_ledger, read_table
from tests.conftest import data_dir


def _owner_ledger(ledger, owner):
    keep = F.col("owner_id") == owner
    return Ledger(ledger.projects.filter(keep), ledger.tasks.filter(keep), ledger.frames.filter(keep))


def _first(value):
    """Sorts NULL first."""
    return value is not None, value


def _report(own, req):
    """A request's report on its own: (lines in reading order, seconds, active cells)."""
    kind = req["kind"]
    if kind == "log":
        rows = reports.period_log(own, req["from_date"], req["to_date"], req["project"], req["task"]).collect()
        rows.sort(key=lambda r: (_first(r.project), r.project_id, r.first_start, r.task_id))
        return [(None, r.project, r.task_id, r.task, r.first_start, r.last_end, r.task_s, None) for r in rows], sum(r.task_s for r in rows), None
    if kind == "report":
        rows = reports.monthly_report(own, req["month"], all_monthly=bool(req["monthly"])).collect()
        rows.sort(key=lambda r: (_first(r.project), _first(r.start), r.task_id))
        return [(None, r.project, r.task_id, r.task, r.start, r.end, r.total_s, None) for r in rows], sum(r.total_s for r in rows), None
    backwards = req["from_date"] > req["to_date"]
    if kind == "daily":
        rows = [] if backwards else reports.daily_breakdown(own, req["from_date"], req["to_date"]).collect()
        rows.sort(key=lambda r: (r.day, r.task_id or 0))
        return [(r.day, r.project, r.task_id, r.task, None, None, r.task_s, None) for r in rows], sum(r.task_s for r in rows), None
    rows = [] if backwards else reports.activity_timeline(own, req["from_date"], req["to_date"], req["project"], req["task"]).collect()
    rows.sort(key=lambda r: (r.task_id, r.day))
    return [(r.day, r.project, r.task_id, r.task, None, None, None, r.label) for r in rows], None, sum(r.label not in ("weekend", "idle") for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bulk_answers_match_single_reports(spark, scale):
    session.prepare(spark)
    ledger = read_ledger(spark, data_dir(scale))
    requests = read_table(spark, data_dir(scale), "period_requests")
    answers = period_requests.answer(ledger, requests).collect()
    resolved = {r["request_id"]: r for r in period_requests.resolved_requests(requests).collect()}
    lines = defaultdict(list)
    for row in sorted(period_requests.answer_in_full(ledger, requests).collect(), key=lambda r: r[:2]):
        lines[row.request_id].append(row)
    assert any(a["status"] == "ok" for a in answers)
    for a in answers:
        found = lines.pop(a["request_id"], [])
        if a["status"] != "ok":
            assert a["n_rows"] is None and not found
            continue
        expected, seconds, active = _report(_owner_ledger(ledger, a["owner_id"]), resolved[a["request_id"]])
        assert (a["n_rows"], a["seconds"], a["active_cells"]) == (len(expected), seconds, active), a
        assert [tuple(row)[1:] for row in found] == [(k, *line) for k, line in enumerate(expected, 1)], a
    assert not lines
