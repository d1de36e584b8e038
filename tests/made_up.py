"""Small made-up ledgers and logs that hold rare cases often: shared names, several running frames, many cancels."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from hourglass import schema as S

START = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)


def hours(count):
    return dt.timedelta(hours=count)


def write_tables(folder, owners=150, seed=5):
    """Writes projects, tasks, frames and commands; returns the folder."""
    chosen = random.Random(seed)
    tables = {"projects": [], "tasks": [], "frames": [], "commands": []}
    for owner in range(owners):
        projects = [(owner, k, chosen.choice("pq")) for k in range(1, chosen.randint(2, 4))]
        tasks = [(owner, 10 * k, chosen.randint(1, 3), chosen.choice(["a", "a", "b", "A", None]), None) for k in range(1, chosen.randint(2, 8))]
        tables["projects"] += projects
        tables["tasks"] += tasks
        for k in range(chosen.randint(0, 6)):
            start = START - hours(chosen.randint(1, 90))
            end = None if chosen.random() < 0.4 else start + hours(chosen.randint(-1, 9))
            row = owner, 5 * k + 1, chosen.choice(tasks)[1], start, 60, end, None if end is None else 0
            tables["frames"] += [row] * chosen.choice([1, 1, 2])
        at = START
        for seq in range(1, chosen.randint(1, 25)):
            at += chosen.choice([hours(0), hours(1), hours(30)])
            op = chosen.choice(["start"] * 5 + ["stop", "Cancel ", "cancel", "shift", "shift", "pause"])
            row = (owner, seq * 3, at, 120, op, chosen.choice(["p", "q", "p", "q", "r", None]), chosen.choice(["a", "a", "b", "c", ""]),
                   chosen.choice([0, 0, 600, -7200]), chosen.choice([True, False, None]), at)
            tables["commands"] += [row] * chosen.choice([1, 1, 1, 2])
    for name, rows in tables.items():
        columns = S.TABLES[name].fieldNames()
        kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "int": pa.int32(),
                 "timestamp": pa.timestamp("us", "UTC")}
        types = [kinds[S.TABLES[name][c].dataType.simpleString().replace("bigint", "long")] for c in columns]
        arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        pq.write_table(pa.table(dict(zip(columns, arrays))), os.path.join(folder, f"{name}.parquet"))
    return str(folder)
