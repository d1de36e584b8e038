"""Step-by-step reference implementations used only to test the Spark jobs.

They follow the stated rules literally, one command at a time, on small
tables loaded into Python.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from fractions import Fraction

import duckdb

KNOWN = {"start", "stop", "cancel", "shift"}


def _load(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")

    def q(sql):
        return con.execute(sql).fetchall()

    projects = q(f"SELECT owner_id, project_id, name FROM '{tables_dir}/projects.parquet'")
    tasks = q(f"SELECT owner_id, task_id, project_id, name, coalesce(monthly, false) FROM '{tables_dir}/tasks.parquet'")
    frames = q(f"SELECT DISTINCT owner_id, frame_id, task_id, start_ts, start_offset_min, end_ts, end_offset_min "
               f"FROM '{tables_dir}/frames.parquet'")
    commands = q(f"SELECT DISTINCT ON (owner_id, seq) owner_id, seq, ts, offset_min, op, project, task, delta_s, switch "
                 f"FROM '{tables_dir}/commands.parquet' ORDER BY owner_id, seq")
    return projects, tasks, frames, commands


def clean_state(tables_dir: str):
    projects, tasks, frames, commands = _load(tables_dir)
    pkeys = {(o, p) for o, p, _ in projects}
    tasks = [t for t in tasks if (t[0], t[2]) in pkeys]
    tkeys = {(t[0], t[1]) for t in tasks}
    frames = [f for f in frames if (f[0], f[2]) in tkeys]
    return projects, tasks, frames, commands


def seconds(start, end):
    return (end - start) // dt.timedelta(seconds=1)


def owners_and_logs(tables_dir: str):
    """Each owner's ledger as changeable state, and each owner's commands in order."""
    projects, tasks, frames, commands = clean_state(tables_dir)
    states = defaultdict(lambda: {"projects": [], "tasks": {}, "frames": {}})
    for o, p, n in projects:
        states[o]["projects"].append((p, n))
    for o, t, p, n, m in tasks:
        states[o]["tasks"][t] = [p, n, m]
    for o, f, t, s, so, e, eo in frames:
        states[o]["frames"][f] = [t, s, so, e, eo, 0 if e is None else None]
    logs = defaultdict(list)
    for c in commands:
        logs[c[0]].append(c[1:])
    for o in logs:
        states[o]["last_frame"] = max(states[o]["frames"], default=0)
        states[o]["last_task"] = max(states[o]["tasks"], default=0)
        logs[o].sort(key=lambda c: c[0])
    return states, logs


def running_frames(st):
    return sorted(f for f, v in st["frames"].items() if v[3] is None)


def apply_command(st, command) -> str:
    """Changes one owner's state by one command; returns its outcome."""
    seq, ts, off, op, project, task, delta, switch = command
    op = (op or "").strip().lower()
    running = running_frames(st)
    if op not in KNOWN:
        return "invalid"
    if op == "start":
        if not project or not task:
            return "invalid"
        pids = [p for p, n in st["projects"] if n == project]
        if not pids:
            return "project_missing"
        pid = min(pids)
        tids = [t for t, v in st["tasks"].items() if v[0] == pid and v[1] == task]
        tid = min(tids) if tids else None
        if tid is not None and any(st["frames"][f][0] == tid for f in running):
            return "already_running"
        if running and not switch:
            return "declined"
        for f in running:
            st["frames"][f][3:5] = ts, off
        if tid is None:
            tid = st["last_task"] = st["last_task"] + 1
            st["tasks"][tid] = [pid, task, False]
        st["last_frame"] += 1
        st["frames"][st["last_frame"]] = [tid, ts + dt.timedelta(seconds=delta), off, None, None, seq]
        return "ok"
    if not running:
        return "not_running"
    if op == "stop":
        for f in running:
            st["frames"][f][3:5] = ts + dt.timedelta(seconds=delta), off
    elif op == "cancel":
        for f in running:
            del st["frames"][f]
        used = {v[0] for v in st["frames"].values()}
        for t in [t for t in st["tasks"] if t not in used]:
            del st["tasks"][t]
    else:
        base = st["frames"][running[0]][1]
        for f in running:
            st["frames"][f][1] = base + dt.timedelta(seconds=delta)
    return "ok"


def replay(tables_dir: str):
    """Returns (frames rows, outcome rows) of a full stepwise replay."""
    states, logs = owners_and_logs(tables_dir)
    outcomes = [(owner, c[0], apply_command(states[owner], c)) for owner, log in logs.items() for c in log]
    rows = []
    for owner, st in states.items():
        names = dict(st["projects"])
        for f, (t, s, so, e, eo, opened) in st["frames"].items():
            if opened is None:
                continue
            p, n, _ = st["tasks"][t]
            rows.append((owner, opened, names.get(p), n, s, so, e, eo))
    return rows, outcomes


def receipts(tables_dir: str):
    """What every command reports back, worked out from the whole ledger around each command."""
    states, logs = owners_and_logs(tables_dir)
    rows = []
    for owner, log in logs.items():
        st = states[owner]
        names = dict(st["projects"])

        def tell(seq, event, frame, ts, tasks):
            task, start, _, end = st["frames"].get(frame, frames.get(frame))[:4]
            held = frames if event == "cancelled" else st["frames"]
            total = sum(seconds(v[1], v[3] or ts) for v in held.values() if v[0] == task)
            rows.append((owner, seq, event, names[tasks[task][0]], tasks[task][1], seconds(start, end or ts), total))

        for command in log:
            seq, ts, _, op = command[:4]
            running = running_frames(st)
            frames = {f: list(v) for f, v in st["frames"].items()} if (op or "").strip().lower() == "cancel" else {}
            tasks = dict(st["tasks"])
            outcome, op = apply_command(st, command), (op or "").strip().lower()
            if outcome in ("already_running", "declined"):
                tell(seq, "running", running[0], ts, tasks)
            if outcome == "ok" and running:
                tell(seq, {"start": "stopped", "stop": "stopped", "cancel": "cancelled", "shift": "shifted"}[op], running[0], ts, tasks)
            if outcome == "ok" and op == "start":
                tell(seq, "started", st["last_frame"], ts, st["tasks"])
    return rows


def daily_status(tables_dir: str, first: dt.date, last: dt.date):
    """Each owner's running task at the end of each day, from a replay that is cut off there."""
    states, logs = owners_and_logs(tables_dir)
    rows = []
    for owner, st in states.items():
        names, log = dict(st["projects"]), logs.get(owner, [])
        day = first
        while st["projects"] and day <= last:
            end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
            latest = max((c[0] for c in log if c[1] < end), default=None)
            while log and latest is not None and log[0][0] <= latest:
                apply_command(st, log.pop(0))
            running = running_frames(st)
            if running:
                task, start = st["frames"][running[0]][:2]
                rows.append((owner, day, True, names[st["tasks"][task][0]], st["tasks"][task][1], start, seconds(start, end)))
            else:
                rows.append((owner, day, False, None, None, None, None))
            day += dt.timedelta(days=1)
    return rows


def read_time(text):
    """(instant, offset in minutes, year) of strict RFC 3339 text, or None."""
    found = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):(\d\d))", text or "", re.ASCII)
    if not found:
        return None
    wall, fraction, sign, hours, minutes = found.groups()
    if sign and (int(hours) > 23 or int(minutes) > 59):
        return None
    try:
        at = dt.datetime.fromisoformat(wall)
    except ValueError:
        return None
    offset = (-1 if sign == "-" else 1) * (60 * int(hours or 0) + int(minutes or 0))
    year = at.year
    if year == 1:
        return None, offset, year
    at = at.replace(tzinfo=dt.timezone.utc) - dt.timedelta(minutes=offset)
    return at + dt.timedelta(microseconds=int(((fraction or "") + "000000")[:6])), offset, year


def legacy_frames(tables_dir: str):
    """(accepted frames, refused rows) of the legacy dump."""
    frames, refused = [], []
    rows = duckdb.sql(f"SELECT DISTINCT owner_id, id, task_id, start_time, end_time FROM '{tables_dir}/raw_frames.parquet'").fetchall()
    for owner, k, task, start, end in rows:
        began, ended = read_time(start), read_time(end)
        reason = ("bad_start" if began is None else "bad_end" if end is not None and ended is None
                  else "zero_end" if ended and ended[2] == 1 else None)
        if reason:
            refused.append((owner, k, reason, start, end))
        else:
            frames.append((owner, k, task, *began[:2], *(ended[:2] if ended else (None, None))))
    return frames, refused


def read_duration(text):
    """Whole microseconds of duration text, or None."""
    number, units = r"(\d+\.?\d*|\.\d+)", {"ns": 1, "us": 10**3, "µs": 10**3, "μs": 10**3, "ms": 10**6, "s": 10**9, "m": 60 * 10**9, "h": 3600 * 10**9}
    pair = f"{number}({'|'.join(units)})"
    if not re.fullmatch(f"[-+]?(0|({pair})+)", text or "", re.ASCII):
        return None
    nanos = sum(int(Fraction("0" + value if value[0] == "." else value.rstrip(".")) * units[unit]) for value, unit in re.findall(pair, text))
    return (-1 if text[0] == "-" else 1) * (nanos // 1000)


def book_entries(states, tables_dir: str):
    """Books all manual entries into the owners' states; returns (outcome rows, created tasks)."""
    entries = duckdb.connect()
    entries.execute("SET TimeZone = 'UTC'")
    rows = entries.execute("SELECT DISTINCT entry_id, owner_id, entered_at, offset_min, project, task, duration, shift "
                           f"FROM '{tables_dir}/timesheet.parquet' ORDER BY entry_id").fetchall()
    outcomes, created = [], []
    for st in states.values():
        st["next_frame"], st["next_task"] = max(st["frames"], default=0), max(st["tasks"], default=0)
    for entry, owner, at, offset, project, task, duration, shift in rows:
        st, length = states[owner], read_duration(duration)
        pids = [p for p, n in st["projects"] if n == project]
        if length is None or not pids:
            outcomes.append((entry, owner, "bad_duration" if length is None else "project_missing", *[None] * 5))
            continue
        tids = [t for t, v in st["tasks"].items() if v[:2] == [min(pids), task]]
        if not tids:
            st["next_task"] += 1
            tids = [st["next_task"]]
            st["tasks"][tids[0]] = [min(pids), task, False]
            created.append((owner, tids[0], min(pids), task, False))
        end = at + dt.timedelta(microseconds=read_duration(shift) or 0)
        start = (end - dt.timedelta(microseconds=length)).replace(microsecond=0)
        end = end.replace(microsecond=0)
        st["next_frame"] += 1
        st["frames"][st["next_frame"]] = [min(tids), start, offset, end, offset, "manual"]
        outcomes.append((entry, owner, "ok", st["next_frame"], min(tids), start, end, seconds(start, end)))
    return outcomes, created


def hours_by_source(tables_dir: str):
    """Seconds per owner, project, task name, month and source after loading all sources in turn."""
    states, logs = owners_and_logs(tables_dir)
    legacy = defaultdict(list)
    for owner, k, task, *times in legacy_frames(tables_dir)[0]:
        if task in states[owner]["tasks"]:
            legacy[owner].append((k, [task, *times, -1]))
    for owner, st in states.items():
        for frame in st["frames"].values():
            frame[5] = "stored"
        last = max(st["frames"], default=0)
        for place, (_, frame) in enumerate(sorted(legacy[owner], key=lambda x: x[0]), 1):
            st["frames"][last + place] = frame
        st["last_frame"], st["last_task"] = max(st["frames"], default=0), max(st["tasks"], default=0)
        for command in logs.get(owner, []):
            apply_command(st, command)
    book_entries(states, tables_dir)
    sums = defaultdict(lambda: [0] * 4)
    for owner, st in states.items():
        names = dict(st["projects"])
        for task, start, _, end, offset, opened in st["frames"].values():
            if end is not None:
                project, name, _ = st["tasks"][task]
                month = None if offset is None else (end + dt.timedelta(minutes=offset)).date().replace(day=1)
                source = {"stored": 0, -1: 1, "manual": 3}.get(opened, 2)
                sums[owner, project, names[project], name, month][source] += int(end.timestamp() // 1) - int(start.timestamp() // 1)
    return [(*key, *parts, sum(parts)) for key, parts in sums.items()]
