"""Input that is rare but must neither stop a job nor lose other people's rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from hourglass import schema as S
from hourglass import session
from hourglass.functions.periods import resolve_date
from hourglass.operators import intake, period_requests
from hourglass.sources.ledger import Ledger, read_ledger, read_table
from tests.conftest import data_dir

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 7, 1, 9, tzinfo=UTC)


def frame(owner, number, task, start, end):
    return owner, number, task, start, 0, end, 0


def ledger(spark, projects, tasks, frames):
    return Ledger(spark.createDataFrame(projects, S.PROJECTS), spark.createDataFrame(tasks, S.TASKS),
                  spark.createDataFrame(frames, S.FRAMES))


def test_steps_out_of_the_calendar_are_flagged(spark):
    session.prepare(spark)
    texts = [f"{sign}{count}{unit}" for sign in ("", "-") for count in ("999999999", "9" * 30, "2100000") for unit in "dwmy"]
    texts.remove("2100000d")
    texts += ["-700000d", "7000y", "+1d", "-d"]
    value, bad = resolve_date(F.col("t"), F.lit(AS_OF))
    found = {row.t: (row.d, row.bad) for row in spark.createDataFrame([(t,) for t in texts], "t string")
             .select("t", value.alias("d"), bad.alias("bad")).collect()}
    assert [found.pop(t) for t in texts[-4:]] == [
        (dt.date(2024, 7, 1) - dt.timedelta(700_000), False), (dt.date(9024, 7, 1), False), (dt.date(2024, 7, 2), False), (dt.date(2024, 7, 1), False)]
    assert set(found.values()) == {(None, True)}


def test_requests_far_apart_and_owners_without_projects(spark):
    session.prepare(spark)
    start = dt.datetime(2024, 2, 5, 9, tzinfo=UTC)
    led = ledger(spark, [(1, 1, "p")], [(1, 1, 1, "t", True)], [frame(1, 1, 1, start, start + dt.timedelta(hours=1))])
    row = {name: None for name in S.PERIOD_REQUESTS.fieldNames()} | {"owner_id": 1, "as_of": AS_OF}
    asked = [{"kind": "report", "month_text": "2024-02"}, {"kind": "report", "month_text": "0224-02"},
             {"kind": "daily", "from_text": "2024-02-05", "to_text": "2024-02-07"},
             {"kind": "daily", "from_text": "2024-02-05", "to_text": "2024-02-07", "owner_id": 2}]
    rows = [tuple((row | {"request_id": k} | x).values()) for k, x in enumerate(asked)]
    found = period_requests.answer(led, spark.createDataFrame(rows, S.PERIOD_REQUESTS)).orderBy("request_id").collect()
    assert [(a.status, a.n_rows, a.seconds) for a in found] == [("ok", 1, 3600), ("ok", 0, 0), ("ok", 3, 3600), ("ok", 0, 0)]


def test_clean_and_refused_commands_make_up_the_log(spark):
    session.prepare(spark)
    log = read_table(spark, data_dir("odd"), "commands")
    clean, refused = (x.select("owner_id", "seq").collect() for x in (intake.clean_commands(log), intake.refused_commands(log)))
    keys = {tuple(x) for x in log.select("owner_id", "seq").collect()}
    assert refused and sorted([*map(tuple, clean), *map(tuple, refused)]) == sorted(keys)
    assert {*log.columns, "bad_op", "late", "missing_name"} <= set(intake.refused_commands(log).columns)
