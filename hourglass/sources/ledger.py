"""Reading the ledger and bringing it to the clean form every report assumes.

A ledger is three DataFrames (projects, tasks, frames) whose ids are unique
within an owner only, so every join below includes ``owner_id``.

Cleaning rules, applied once here so no report repeats them:

* a frame row that appears several times counts once (copies are whole-row
  copies, so ``distinct`` is exact, and it keeps filters on any column
  pushable into the Parquet scan);
* a task whose project is missing is an orphan and is dropped, and so is every
  frame whose task is missing or orphaned (deletes that once left orphans
  behind are cascaded here);
* a NULL ``monthly`` flag reads as false.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass import schema as S

OWNER = "owner_id"


@dataclass(frozen=True)
class Ledger:
    projects: DataFrame
    tasks: DataFrame
    frames: DataFrame
    is_clean: bool = False

    def with_frames(self, frames: DataFrame) -> "Ledger":
        return replace(self, frames=frames)

    def with_tasks(self, tasks: DataFrame) -> "Ledger":
        return replace(self, tasks=tasks)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of ``tables_dir`` with its fixed schema."""
    schema = S.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str) -> Ledger:
    """The ledger exactly as stored (repeats and orphans included)."""
    return Ledger(
        projects=read_table(spark, tables_dir, "projects"),
        tasks=read_table(spark, tables_dir, "tasks"),
        frames=read_table(spark, tables_dir, "frames"),
    )


def valid_tasks(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tasks whose project exists, with NULL ``monthly`` read as false."""
    keys = projects.select(OWNER, "project_id")
    return (
        tasks.join(keys, [OWNER, "project_id"], "left_semi")
        .withColumn("monthly", F.coalesce(F.col("monthly"), F.lit(False)))
    )


def clean_frames(frames: DataFrame, tasks: DataFrame) -> DataFrame:
    """Distinct frames whose task is in ``tasks`` (already cleaned).

    Copies are dropped last: frames that met their tasks lie together already, so all is done in one shuffle.
    """
    return frames.join(tasks.select(OWNER, "task_id"), [OWNER, "task_id"], "left_semi").distinct()


def clean(ledger: Ledger, frame_filter: Column | None = None) -> Ledger:
    """The clean ledger.

    ``frame_filter`` is applied to the raw frame scan before de-duplication;
    callers pass a necessary condition on stored columns so Parquet row groups
    outside a report's period are skipped.
    """
    if ledger.is_clean:
        if frame_filter is None:
            return ledger
        return ledger.with_frames(ledger.frames.filter(frame_filter))
    tasks = valid_tasks(ledger.projects, ledger.tasks)
    frames = ledger.frames
    if frame_filter is not None:
        frames = frames.filter(frame_filter)
    return Ledger(ledger.projects, tasks, clean_frames(frames, tasks), is_clean=True)


def counted_once(ledger: Ledger, frame_filter: Column | None = None) -> Ledger:
    """Clean projects and tasks, and every frame once, orphans among them.

    Reports that add frames up by task start from this and join the sums to the clean tasks, which drops those of
    orphans. A task with a huge share of all frames is then summed where its frames lie; in ``clean`` they would
    first have to meet in one place.
    """
    if ledger.is_clean:
        return clean(ledger, frame_filter)
    frames = ledger.frames if frame_filter is None else ledger.frames.filter(frame_filter)
    return Ledger(ledger.projects, valid_tasks(ledger.projects, ledger.tasks), frames.distinct())


def load_clean(spark: SparkSession, tables_dir: str, frame_filter: Column | None = None) -> Ledger:
    return clean(read_ledger(spark, tables_dir), frame_filter)


def owners_with_projects(projects: DataFrame) -> DataFrame:
    return projects.select(OWNER).distinct()
