"""A literal, request-by-request reading of the edit rules, for tests only."""

from __future__ import annotations

import datetime as dt

import duckdb


def _requests(tables_dir: str, kind: str | None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(
        f"SELECT owner_id, seq, kind, project, task, to_project, to_task, frame_index, monthly, "
        f"start_delta_s, end_delta_s FROM '{tables_dir}/edit_requests.parquet' {f"WHERE kind = '{kind}'" if kind else ''} "
        f"ORDER BY owner_id, seq").fetchall()
