"""Reference SQL (DuckDB dialect) for the standard runs in ``standard``.

Each constant states, as plain SQL over the tables registered as views under
their own names, what the matching run returns with its default parameters.
The test suite runs both and compares them; the SQL favours clarity over
speed (correlated filters, cross joins with the day list) and is not used by
the library itself.
"""

# Clean ledger shared by every statement: frames counted once, orphans
# dropped, NULL monthly read as false, local times = instant + offset.
_CLEAN = """
WITH p AS (SELECT owner_id, project_id, name FROM projects),
t AS (
  SELECT owner_id, task_id, project_id, name, coalesce(monthly, false) AS monthly
  FROM tasks x
  WHERE EXISTS (SELECT 1 FROM projects y WHERE y.owner_id = x.owner_id AND y.project_id = x.project_id)
),
f AS (
  SELECT DISTINCT owner_id, frame_id, task_id, start_ts, start_offset_min, end_ts, end_offset_min
  FROM frames x
  WHERE EXISTS (SELECT 1 FROM t WHERE t.owner_id = x.owner_id AND t.task_id = x.task_id)
),
fl AS (
  SELECT *,
    CAST(date_diff('second', start_ts, end_ts) AS BIGINT) AS dur,
    (start_ts AT TIME ZONE 'UTC') + to_minutes(start_offset_min) AS start_local,
    (end_ts AT TIME ZONE 'UTC') + to_minutes(end_offset_min) AS end_local
  FROM f
),
named AS (
  SELECT t.owner_id, t.task_id, t.project_id, p.name AS project, t.name AS task, t.monthly
  FROM t JOIN p USING (owner_id, project_id)
)
"""

_ASCII_FOLD = "translate({col}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _contains(col: str, pattern: str) -> str:
    return f"coalesce({_ASCII_FOLD.format(col=col)} LIKE '%{pattern}%', false)"


FRAME_TIME_COLUMNS_SQL = _CLEAN + """
SELECT owner_id, frame_id, dur AS dur_s, start_local, end_local,
  CAST(start_local AS DATE) AS start_date, CAST(end_local AS DATE) AS end_date,
  CAST(end_ts AT TIME ZONE 'UTC' AS DATE) AS end_date_utc
FROM fl
"""

FORMAT_HOURS_SQL = _CLEAN + """
, tot AS (
  SELECT t.owner_id, t.task_id,
    CAST(coalesce(sum(date_diff('second', f.start_ts,
         coalesce(f.end_ts, TIMESTAMPTZ '2024-07-01 00:00:00+00'))), 0) AS BIGINT) AS total_s
  FROM t LEFT JOIN f USING (owner_id, task_id) GROUP BY t.owner_id, t.task_id
)
SELECT owner_id, task_id, total_s, printf('%.2fh', total_s / 3600.0) AS hours FROM tot
"""

FILTER_BY_NAME_SQL = _CLEAN + f"""
SELECT owner_id, task_id, project, task FROM named
WHERE {_contains('project', 'la')} AND {_contains('task', 'es')}
"""

ENDED_BETWEEN_SQL = _CLEAN + """
SELECT owner_id, frame_id, task_id, end_local FROM fl
WHERE end_ts IS NOT NULL AND CAST(end_local AS DATE) >= DATE '2024-02-01'
  AND CAST(end_local AS DATE) < DATE '2024-03-01'
"""

CONTAINED_IN_SQL = _CLEAN + """
SELECT owner_id, frame_id, task_id, dur AS dur_s FROM fl
WHERE start_ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND (end_ts IS NULL OR end_ts <= TIMESTAMPTZ '2024-03-01 00:00:00+00')
"""

_FEBRUARY_DAYS = """
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-02-29', INTERVAL 1 DAY) g(d)
)
"""

DAY_SPINE_SQL = _CLEAN + ", " + _FEBRUARY_DAYS + """
SELECT o.owner_id, d.day FROM (SELECT DISTINCT owner_id FROM p) o CROSS JOIN days d
"""

FRAMES_BY_DAY_SQL = _CLEAN + """
SELECT owner_id, frame_id, task_id, CAST(end_local AS DATE) AS day FROM fl
WHERE end_ts IS NOT NULL AND CAST(start_local AS DATE) = CAST(end_local AS DATE)
  AND CAST(end_local AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
"""

ACTIVITY_DAYS_SQL = _CLEAN + """
SELECT DISTINCT owner_id, task_id, CAST(end_local AS DATE) AS day FROM fl
WHERE end_ts IS NOT NULL AND CAST(start_local AS DATE) = CAST(end_local AS DATE)
  AND CAST(end_local AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
"""

_LOG_BODY = """
, pf AS (
  SELECT * FROM fl WHERE end_ts IS NOT NULL
    AND CAST(end_local AS DATE) >= DATE '2024-02-01' AND CAST(end_local AS DATE) < DATE '2024-03-01'
),
agg AS (
  SELECT owner_id, task_id, min(start_local) AS first_start, max(end_local) AS last_end,
    CAST(sum(dur) AS BIGINT) AS task_s
  FROM pf GROUP BY owner_id, task_id
),
rows AS (
  SELECT n.owner_id, n.project_id, n.project, a.task_id, n.task, a.first_start, a.last_end, a.task_s,
    CAST(sum(a.task_s) OVER (PARTITION BY n.owner_id, n.project_id) AS BIGINT) AS project_s
  FROM agg a JOIN named n USING (owner_id, task_id)
)
"""

PERIOD_LOG_SQL = _CLEAN + _LOG_BODY + """
SELECT *, CAST(sum(task_s) OVER (PARTITION BY owner_id) AS BIGINT) AS total_s FROM rows
"""

PERIOD_LOG_FILTERED_SQL = _CLEAN + _LOG_BODY + f"""
, kept AS (SELECT * FROM rows WHERE {_contains('project', 'la')} AND {_contains('task', 'es')})
SELECT *, CAST(sum(task_s) OVER (PARTITION BY owner_id) AS BIGINT) AS total_s FROM kept
"""

PERIOD_LOG_FRAMES_SQL = _CLEAN + _LOG_BODY + """
, idx AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY owner_id, task_id ORDER BY frame_id) - 1 AS INTEGER) AS frame_index
  FROM fl
)
SELECT owner_id, task_id, frame_id, frame_index, start_local, end_local, dur AS dur_s
FROM idx
WHERE (owner_id, task_id) IN (SELECT (owner_id, task_id) FROM agg)
  AND start_ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND (end_ts IS NULL OR end_ts <= TIMESTAMPTZ '2024-03-01 00:00:00+00')
"""


def _report(all_monthly: bool, months: str) -> str:
    flag = "true" if all_monthly else "n.monthly"
    return _CLEAN + f"""
, months AS ({months}),
per AS (
  SELECT m.lo AS month, n.owner_id, n.project_id, n.project, n.task_id, n.task, {flag} AS monthly,
    CAST(m.lo AS TIMESTAMP) AS lo, CAST(m.lo + INTERVAL 1 MONTH AS TIMESTAMP) AS hi,
    min(fl.start_local) AS all_start, max(fl.end_local) AS all_end,
    CAST(coalesce(sum(fl.dur), 0) AS BIGINT) AS all_total,
    min(fl.start_local) FILTER (WHERE fl.end_local > CAST(m.lo AS TIMESTAMP)) AS m_start,
    max(fl.end_local) FILTER (WHERE fl.end_local < CAST(m.lo + INTERVAL 1 MONTH AS TIMESTAMP)) AS m_end,
    CAST(coalesce(sum(fl.dur) FILTER (WHERE fl.start_local > CAST(m.lo AS TIMESTAMP)
         AND fl.end_local < CAST(m.lo + INTERVAL 1 MONTH AS TIMESTAMP)), 0) AS BIGINT) AS m_total
  FROM months m CROSS JOIN named n JOIN fl ON fl.owner_id = n.owner_id AND fl.task_id = n.task_id
  GROUP BY ALL
)
SELECT month, owner_id, project_id, project, task_id, task, monthly,
  CASE WHEN monthly THEN m_start ELSE all_start END AS start,
  CASE WHEN monthly THEN m_end ELSE all_end END AS "end",
  CASE WHEN monthly THEN m_total ELSE all_total END AS total_s
FROM per
WHERE (all_end > lo AND all_end < hi) OR (monthly AND m_total > 0)
"""


_FEBRUARY = "SELECT DATE '2024-02-01' AS lo"
_HISTORY = ("SELECT CAST(d AS DATE) AS lo FROM generate_series(TIMESTAMP '2023-07-01', "
            "TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) g(d)")

_REPORT_COLUMNS = "owner_id, project_id, project, task_id, task, monthly, start, \"end\", total_s"
MONTHLY_REPORT_SQL = f"SELECT {_REPORT_COLUMNS} FROM (" + _report(False, _FEBRUARY) + ")"
MONTHLY_REPORT_ALL_MONTHLY_SQL = f"SELECT {_REPORT_COLUMNS} FROM (" + _report(True, _FEBRUARY) + ")"
REPORT_HISTORY_SQL = _report(False, _HISTORY)

DAILY_BREAKDOWN_SQL = _CLEAN + ", " + _FEBRUARY_DAYS + """
, agg AS (
  SELECT owner_id, CAST(end_ts AT TIME ZONE 'UTC' AS DATE) AS day, task_id, CAST(sum(dur) AS BIGINT) AS task_s
  FROM fl WHERE end_ts IS NOT NULL
    AND CAST(end_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
  GROUP BY ALL
),
rows AS (
  SELECT a.*, n.project_id, n.project, n.task,
    CAST(sum(a.task_s) OVER (PARTITION BY a.owner_id, a.day, n.project_id) AS BIGINT) AS project_s,
    CAST(sum(a.task_s) OVER (PARTITION BY a.owner_id, a.day) AS BIGINT) AS day_s
  FROM agg a JOIN named n USING (owner_id, task_id)
),
grid AS (
  SELECT o.owner_id, d.day, r.project_id, r.project, r.task_id, r.task,
    coalesce(r.task_s, 0) AS task_s, coalesce(r.project_s, 0) AS project_s, coalesce(r.day_s, 0) AS day_s
  FROM (SELECT DISTINCT owner_id FROM p) o CROSS JOIN days d
  LEFT JOIN rows r ON r.owner_id = o.owner_id AND r.day = d.day
)
SELECT *, CAST(sum(task_s) OVER (PARTITION BY owner_id) AS BIGINT) AS range_s FROM grid
"""

ACTIVITY_TIMELINE_SQL = _CLEAN + ", " + _FEBRUARY_DAYS + """
, act AS (
  SELECT DISTINCT owner_id, task_id, CAST(end_local AS DATE) AS day FROM fl
  WHERE end_ts IS NOT NULL AND CAST(start_local AS DATE) = CAST(end_local AS DATE)
    AND CAST(end_local AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
),
grid AS (SELECT DISTINCT a.owner_id, a.task_id, d.day FROM act a CROSS JOIN days d)
SELECT g.owner_id, g.task_id, n.project, n.task, g.day,
  CASE WHEN a0.day IS NOT NULL THEN
         CASE WHEN a1.day IS NOT NULL AND a2.day IS NOT NULL THEN 'middle'
              WHEN a1.day IS NOT NULL THEN 'end'
              WHEN a2.day IS NOT NULL THEN 'start' ELSE 'single' END
       WHEN dayofweek(g.day) IN (0, 6) THEN 'weekend' ELSE 'idle' END AS label
FROM grid g JOIN named n USING (owner_id, task_id)
LEFT JOIN act a0 ON a0.owner_id = g.owner_id AND a0.task_id = g.task_id AND a0.day = g.day
LEFT JOIN act a1 ON a1.owner_id = g.owner_id AND a1.task_id = g.task_id AND a1.day = g.day - 1
LEFT JOIN act a2 ON a2.owner_id = g.owner_id AND a2.task_id = g.task_id AND a2.day = g.day + 1
"""

TASK_TOTALS_SQL = _CLEAN + """
SELECT t.owner_id, t.task_id, t.project_id, t.name AS task,
  CAST(coalesce(sum(date_diff('second', f.start_ts,
       coalesce(f.end_ts, TIMESTAMPTZ '2024-07-01 00:00:00+00'))), 0) AS BIGINT) AS total_s
FROM t LEFT JOIN f USING (owner_id, task_id) GROUP BY ALL
"""

FRAME_COUNTS_SQL = _CLEAN + """
SELECT t.owner_id, t.task_id, count(f.frame_id) AS n_frames FROM t LEFT JOIN f USING (owner_id, task_id) GROUP BY ALL
"""

TIMER_STATUS_SQL = _CLEAN + """
, run AS (
  SELECT owner_id, arg_min(task_id, frame_id) AS task_id, arg_min(start_ts, frame_id) AS start_ts,
    arg_min(start_offset_min, frame_id) AS off
  FROM f WHERE end_ts IS NULL GROUP BY owner_id
),
tot AS (
  SELECT owner_id, task_id,
    CAST(sum(date_diff('second', start_ts, coalesce(end_ts, TIMESTAMPTZ '2024-07-01 00:00:00+00'))) AS BIGINT) AS total_s
  FROM f GROUP BY ALL
)
SELECT o.owner_id, r.task_id IS NOT NULL AS running, n.project_id, n.project, r.task_id, n.task,
  (r.start_ts AT TIME ZONE 'UTC') + to_minutes(r.off) AS start_local,
  CAST(date_diff('second', r.start_ts, TIMESTAMPTZ '2024-07-01 00:00:00+00') AS BIGINT) AS elapsed_s,
  tot.total_s
FROM (SELECT DISTINCT owner_id FROM p) o
LEFT JOIN run r USING (owner_id)
LEFT JOIN named n ON n.owner_id = r.owner_id AND n.task_id = r.task_id
LEFT JOIN tot ON tot.owner_id = r.owner_id AND tot.task_id = r.task_id
"""

LIST_PROJECTS_SQL = """
SELECT p.owner_id, p.project_id, p.name, count(t.task_id) AS n_tasks
FROM projects p LEFT JOIN tasks t USING (owner_id, project_id) GROUP BY ALL
"""

LIST_TASKS_SQL = _CLEAN + "SELECT owner_id, task_id, project_id, project, task, monthly FROM named"

INDEX_FRAMES_SQL = _CLEAN + """
SELECT owner_id, frame_id, task_id,
  CAST(row_number() OVER (PARTITION BY owner_id, task_id ORDER BY frame_id) - 1 AS INTEGER) AS frame_index
FROM f
"""

ENRICH_FRAMES_SQL = """
SELECT f.owner_id, f.frame_id, f.task_id, t.name AS task,
  CASE WHEN t.task_id IS NOT NULL THEN coalesce(t.monthly, false) END AS monthly,
  p.project_id, p.name AS project, f.start_ts, f.start_offset_min, f.end_ts, f.end_offset_min
FROM (SELECT DISTINCT * FROM frames) f
LEFT JOIN tasks t ON t.owner_id = f.owner_id AND t.task_id = f.task_id
LEFT JOIN projects p ON p.owner_id = t.owner_id AND p.project_id = t.project_id
"""

OPEN_FRAMES_SQL = _CLEAN + "SELECT owner_id, frame_id, task_id, start_ts, start_offset_min FROM f WHERE end_ts IS NULL"

CLOSED_FRAMES_SQL = _CLEAN + """
SELECT owner_id, frame_id, task_id, start_ts, start_offset_min, end_ts, end_offset_min, dur AS dur_s
FROM fl WHERE end_ts IS NOT NULL
"""

CLEAN_LEDGER_SQL = _CLEAN + "SELECT * FROM f"

WRITE_LEDGER_PARTITIONED_SQL = _CLEAN + """
SELECT *, CAST(date_trunc('month', end_ts AT TIME ZONE 'UTC') AS DATE) AS end_month FROM f
"""

VALIDATE_LEDGER_SQL = """
WITH d AS (SELECT DISTINCT * FROM frames)
SELECT 'frame' AS entity, owner_id, frame_id AS id, 'repeated_row' AS problem
FROM frames GROUP BY owner_id, frame_id HAVING count(*) > 1
UNION ALL
SELECT 'frame', owner_id, frame_id, 'orphan' FROM d
WHERE NOT EXISTS (SELECT 1 FROM tasks t WHERE t.owner_id = d.owner_id AND t.task_id = d.task_id)
UNION ALL
SELECT 'frame', owner_id, frame_id, 'extra_running' FROM d
WHERE end_ts IS NULL AND EXISTS (
  SELECT 1 FROM d e WHERE e.owner_id = d.owner_id AND e.end_ts IS NULL AND e.frame_id < d.frame_id)
UNION ALL
SELECT 'frame', owner_id, frame_id, 'negative' FROM d WHERE end_ts < start_ts
UNION ALL
SELECT 'task', owner_id, task_id, 'orphan' FROM tasks t
WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.owner_id = t.owner_id AND p.project_id = t.project_id)
UNION ALL
SELECT 'task', owner_id, task_id, 'duplicate_name' FROM tasks t
WHERE EXISTS (SELECT 1 FROM tasks u WHERE u.owner_id = t.owner_id AND u.project_id = t.project_id
  AND u.name = t.name AND u.task_id < t.task_id)
UNION ALL
SELECT 'project', owner_id, project_id, 'duplicate_name' FROM projects p
WHERE EXISTS (SELECT 1 FROM projects q WHERE q.owner_id = p.owner_id AND q.name = p.name
  AND q.project_id < p.project_id)
"""

CASCADE_ORPHANS_SQL = """
WITH orphan_t AS (
  SELECT * FROM tasks t
  WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.owner_id = t.owner_id AND p.project_id = t.project_id)
),
good_t AS (SELECT * FROM tasks EXCEPT SELECT * FROM orphan_t),
orphan_f AS (
  SELECT DISTINCT owner_id, frame_id FROM frames f
  WHERE NOT EXISTS (SELECT 1 FROM good_t t WHERE t.owner_id = f.owner_id AND t.task_id = f.task_id)
),
a AS (SELECT owner_id, count(*) AS n FROM orphan_t GROUP BY owner_id),
b AS (SELECT owner_id, count(*) AS n FROM orphan_f GROUP BY owner_id)
SELECT coalesce(a.owner_id, b.owner_id) AS owner_id, coalesce(a.n, 0) AS orphan_tasks, coalesce(b.n, 0) AS orphan_frames
FROM a FULL JOIN b USING (owner_id)
"""

PRUNE_EMPTY_TASKS_SQL = """
SELECT owner_id, task_id, project_id, name FROM tasks t
WHERE EXISTS (SELECT 1 FROM projects p WHERE p.owner_id = t.owner_id AND p.project_id = t.project_id)
  AND NOT EXISTS (SELECT 1 FROM frames f WHERE f.owner_id = t.owner_id AND f.task_id = t.task_id)
"""

STANDARD_SQL = {
    "frame_time_columns": FRAME_TIME_COLUMNS_SQL,
    "format_hours": FORMAT_HOURS_SQL,
    "filter_by_name": FILTER_BY_NAME_SQL,
    "ended_between": ENDED_BETWEEN_SQL,
    "contained_in": CONTAINED_IN_SQL,
    "day_spine": DAY_SPINE_SQL,
    "frames_by_day": FRAMES_BY_DAY_SQL,
    "activity_days": ACTIVITY_DAYS_SQL,
    "period_log": PERIOD_LOG_SQL,
    "period_log_filtered": PERIOD_LOG_FILTERED_SQL,
    "period_log_frames": PERIOD_LOG_FRAMES_SQL,
    "monthly_report": MONTHLY_REPORT_SQL,
    "monthly_report_all_monthly": MONTHLY_REPORT_ALL_MONTHLY_SQL,
    "report_history": REPORT_HISTORY_SQL,
    "daily_breakdown": DAILY_BREAKDOWN_SQL,
    "activity_timeline": ACTIVITY_TIMELINE_SQL,
    "task_totals": TASK_TOTALS_SQL,
    "frame_counts": FRAME_COUNTS_SQL,
    "timer_status": TIMER_STATUS_SQL,
    "list_projects": LIST_PROJECTS_SQL,
    "list_tasks": LIST_TASKS_SQL,
    "index_frames": INDEX_FRAMES_SQL,
    "enrich_frames": ENRICH_FRAMES_SQL,
    "open_frames": OPEN_FRAMES_SQL,
    "closed_frames": CLOSED_FRAMES_SQL,
    "clean_ledger": CLEAN_LEDGER_SQL,
    "write_ledger_partitioned": WRITE_LEDGER_PARTITIONED_SQL,
    "validate_ledger": VALIDATE_LEDGER_SQL,
    "cascade_orphans": CASCADE_ORPHANS_SQL,
    "prune_empty_tasks": PRUNE_EMPTY_TASKS_SQL,
}
