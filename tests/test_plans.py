"""Physical plans: filters reach the scan, work stays in the JVM, nothing is
funnelled through one partition and no join compares all pairs."""

import re

import pytest

from pyspark.sql import functions as F

from hourglass import session
from hourglass.plans import standard
from hourglass.sources.ledger import read_table
from tests.conftest import data_dir

BATCH_RUNS = ["period_log", "period_log_filtered", "period_log_frames", "monthly_report", "report_history",
              "daily_breakdown", "activity_timeline", "timeline_matrix", "timer_status", "task_totals",
              "frame_counts", "index_frames", "enrich_frames", "validate_ledger", "frames_by_day",
              "ended_between", "contained_in", "answer_period_requests"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_RUNS)
def test_plan_shape(spark, name):
    plan = _plan(getattr(standard, name)(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["period_log", "daily_breakdown", "activity_timeline", "ended_between",
                                  "contained_in", "frames_by_day"])
def test_period_filter_reaches_frames_scan(spark, name):
    plan = _plan(getattr(standard, name)(spark, data_dir("sf0.001")))
    frame_scans = [line for line in plan.splitlines() if "FileScan" in line and "frames.parquet" in line]
    assert frame_scans
    assert all("PushedFilters: [" in line and ("end_ts" in line.split("PushedFilters: [")[1]
                                               or "start_ts" in line.split("PushedFilters: [")[1])
               for line in frame_scans)


def test_log_reads_only_needed_columns(spark):
    plan = _plan(standard.period_log(spark, data_dir("sf0.001")))
    project_scans = [line for line in plan.splitlines() if "FileScan" in line and "projects.parquet" in line]
    allowed = {"owner_id:bigint", "project_id:bigint", "name:string"}
    for line in project_scans:
        fields = line.split("ReadSchema: struct<")[1].rstrip(">").split(",")
        assert set(fields) <= allowed


def _sent_by_task(plan: str) -> list[str]:
    """What is exchanged by owner and task: for each such exchange over frames, the operator that feeds it."""
    lines = [(len(re.match("[ :]*", line).group()) // 3, line) for line in plan.splitlines()]
    feeding = []
    for k, (depth, line) in enumerate(lines):
        if re.search(r"Exchange hashpartitioning\(owner_id#\d+L, task_id#\d+L, \d+\)", line):
            below = []
            for deeper, other in lines[k + 1:]:
                if deeper <= depth:
                    break
                below.append(other)
            if any("FileScan" in x and "frames.parquet" in x for x in below):
                feeding.append(next(x for x in below if not re.search(r"(Project|Filter|Sort) ", x)))
    return feeding


@pytest.mark.parametrize("name", ["task_totals", "frame_counts", "period_log", "monthly_report", "report_history", "daily_breakdown",
                                  "activity_days", "activity_timeline", "timeline_matrix"])
def test_frames_are_added_up_before_tasks_meet(spark, name):
    """A hot task's frames must not be sent to one place; only sums, or distinct days, may."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        df = getattr(standard, name)(spark, data_dir("sf0.001"))
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = _plan(df.select("*"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert all("Aggregate(" in x and "frame_id" not in x for x in _sent_by_task(plan)), plan


def test_many_tasks_are_not_broadcast_for_their_small_file(spark, tmp_path):
    session.prepare(spark)
    ids = spark.range(1_000_000).select((F.col("id") / 12).cast("long").alias("owner_id"), F.col("id").alias("task_id"),
                                        F.concat(F.lit("task "), F.col("id") % 9).alias("name"))
    ids.write.parquet(str(tmp_path / "tasks"))
    tasks = spark.read.parquet(str(tmp_path / "tasks"))
    assert sum(f.stat().st_size for f in (tmp_path / "tasks").glob("*.parquet")) < 10 << 20
    assert "BroadcastHashJoin" not in _plan(tasks.alias("a").join(tasks.alias("b"), ["owner_id", "task_id"]))


def _log_shuffles(plan: str) -> int:
    lines = [(len(re.match("[ :]*", line).group()), line) for line in plan.splitlines()]
    shuffles = 0
    for k, (depth, line) in enumerate(lines):
        if " Exchange " in line.replace("- ", " "):
            below = next((n for n in range(k + 1, len(lines)) if lines[n][0] <= depth), len(lines))
            shuffles += any("FileScan" in x and "delta_s#" in x for _, x in lines[k + 1:below])
    return shuffles


def test_larger_tables_get_more_tasks_not_larger_ones(spark):
    session.prepare(spark)
    many = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.conf.set(many, "64")
    try:
        rows = spark.range(8_000_000, numPartitions=4).select(F.rand(1).alias("key"))
        assert rows.repartition("key").rdd.getNumPartitions() >= 8
    finally:
        spark.conf.unset(many)


def test_middling_tables_are_joined_without_the_driver(spark):
    session.prepare(spark)
    counts = spark.range(3_000_000).groupBy((F.col("id") % 60_000).alias("key")).count()
    joined = spark.range(3_000_000).withColumnRenamed("id", "key").join(counts, "key")
    assert joined.groupBy().agg(F.count("key")).collect()[0][0] == 60_000
    result = joined.groupBy().agg(F.sum("count"))
    result.collect()
    assert "BroadcastHashJoin" not in _plan(result).split("Initial Plan")[0]
