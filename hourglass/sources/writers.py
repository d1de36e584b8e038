"""Persisting ledgers and exports.

Edits never update files in place: every write goes to a new folder, so a
failed or repeated job leaves its input untouched and readers of the old
ledger are never disturbed.  Frames can be partitioned by the UTC month of
their end, which lets period reports prune whole folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass import schema as S
from hourglass.sources.ledger import OWNER, Ledger

END_MONTH = "end_month"


def with_end_month(frames: DataFrame) -> DataFrame:
    """Adds ``end_month``: first day of the UTC month of ``end_ts``, NULL while running."""
    return frames.withColumn(END_MONTH, F.trunc(F.to_date("end_ts"), "MM"))


def write_ledger(ledger: Ledger, path: str, partition_frames: bool = False) -> str:
    """Writes projects, tasks and frames under ``path`` (which must not exist yet)."""
    ledger.projects.select(*S.PROJECTS.fieldNames()).write.mode("errorifexists").option("compression", "zstd").parquet(os.path.join(path, "projects"))
    ledger.tasks.select(*S.TASKS.fieldNames()).write.mode("errorifexists").option("compression", "zstd").parquet(os.path.join(path, "tasks"))
    frames = ledger.frames.select(*S.FRAMES.fieldNames())
    writer = frames
    if partition_frames:
        # In ranges of months each task writes few folders, and a full month is shared by several tasks.
        writer = with_end_month(frames).repartitionByRange(END_MONTH, OWNER, "frame_id")
        writer.write.mode("errorifexists").option("compression", "zstd").partitionBy(END_MONTH).parquet(os.path.join(path, "frames"))
    else:
        writer.write.mode("errorifexists").option("compression", "zstd").parquet(os.path.join(path, "frames"))
    return path


def read_written_ledger(spark: SparkSession, path: str, partitioned: bool = False) -> Ledger:
    frames_schema = S.FRAMES
    if partitioned:
        frames_schema = T.StructType(S.FRAMES.fields + [T.StructField(END_MONTH, T.DateType())])
    return Ledger(
        projects=spark.read.schema(S.PROJECTS).parquet(os.path.join(path, "projects")),
        tasks=spark.read.schema(S.TASKS).parquet(os.path.join(path, "tasks")),
        frames=spark.read.schema(frames_schema).parquet(os.path.join(path, "frames")),
    )


def write_table(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def write_lines_per_owner(lines: DataFrame, path: str) -> str:
    """Writes each owner's ``line`` values, in ``line_no`` order, to one text file.

    All lines of an owner go to one partition, sorted, and the text writer
    keeps that order; ``owner_id=N`` folders hold one file each.
    """
    (lines.repartition(OWNER)
     .sortWithinPartitions(OWNER, "line_no")
     .select(OWNER, "line")
     .write.mode("errorifexists").partitionBy(OWNER).text(path))
    return path
