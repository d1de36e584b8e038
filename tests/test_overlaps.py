"""Double-booked time equals counting every second of small made-up ledgers one by one."""

import datetime as dt
from collections import Counter, defaultdict

from hourglass.operators import overlaps
from hourglass.plans import standard
from tests import brute, made_up
from tests.conftest import data_dir


def test_every_second_is_counted(spark, tmp_path):
    tables = made_up.write_tables(tmp_path, owners=60, seed=9)
    states, _ = brute.owners_and_logs(tables)
    expected = {}
    for owner, st in states.items():
        names, seconds = dict(st["projects"]), defaultdict(Counter)
        for task, start, _, end, *_ in st["frames"].values():
            if end is not None:
                seconds[task].update(range(int(start.timestamp()), int(end.timestamp())))
        n_tasks = Counter(second for found in seconds.values() for second in found)
        for task, found in seconds.items():
            project, name, _ = st["tasks"][task]
            for second, times in found.items():
                day = dt.date(1970, 1, 1) + dt.timedelta(days=second // 86_400)
                sums = expected.setdefault((owner, day, task, names[project], name), [0, 0, 0])
                sums[0] += times
                sums[1] += 1
                sums[2] += n_tasks[second] > 1
    found = {tuple(row)[:5]: list(row)[5:] for row in standard.double_booked_time(spark, tables).collect()}
    assert expected and found == expected and any(sums[2] for sums in expected.values())


def test_no_day_is_longer_than_a_day(spark):
    found = standard.double_booked_time(spark, data_dir("odd"))
    assert not found.isEmpty()
    assert found.filter("NOT (0 <= shared_s AND shared_s <= covered_s AND covered_s <= booked_s AND covered_s BETWEEN 1 AND 86400)").isEmpty()


def test_more_rows_take_more_tasks(spark):
    days = spark.createDataFrame([(1, dt.date(2024, 2, 1))], "owner_id long, day date")
    assert overlaps._spread_by_day(days, 100 * overlaps.TASK_ROWS).rdd.getNumPartitions() == 100
