"""Fixed schemas of the ledger tables and of the request logs that feed it.

Every reader applies these schemas instead of inferring them, so a file with a
stray column type fails loudly at scan time instead of silently changing a
report.
"""

from pyspark.sql import types as T

PROJECTS = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

TASKS = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("monthly", T.BooleanType()),
])

FRAMES = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("start_offset_min", T.IntegerType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("end_offset_min", T.IntegerType()),
])

RAW_FRAMES = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])

COMMANDS = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("offset_min", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("delta_s", T.LongType()),
    T.StructField("switch", T.BooleanType()),
    T.StructField("recv_ts", T.TimestampType()),
])

TIMESHEET = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("offset_min", T.IntegerType()),
    T.StructField("project", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("shift", T.StringType()),
])

EDIT_REQUESTS = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("to_project", T.StringType()),
    T.StructField("to_task", T.StringType()),
    T.StructField("frame_index", T.IntegerType()),
    T.StructField("monthly", T.BooleanType()),
    T.StructField("start_delta_s", T.LongType()),
    T.StructField("end_delta_s", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

PERIOD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("from_text", T.StringType()),
    T.StructField("to_text", T.StringType()),
    T.StructField("month_text", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("monthly", T.BooleanType()),
    T.StructField("as_of", T.TimestampType()),
])

TABLES = {
    "projects": PROJECTS,
    "tasks": TASKS,
    "frames": FRAMES,
    "raw_frames": RAW_FRAMES,
    "commands": COMMANDS,
    "timesheet": TIMESHEET,
    "edit_requests": EDIT_REQUESTS,
    "period_requests": PERIOD_REQUESTS,
}
