"""Session settings every job relies on, and where jobs put what they write.

Reports mix UTC dates with local wall-clock times, so the session time zone is
pinned to UTC before any plan is built.  Jobs that persist results write under
one output root: the ``spark.hourglass.output.dir`` setting when given, otherwise a
folder inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.hourglass.output.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators assume: UTC session time and AQE."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Ledger rows take some 16 times more room while they are sorted than in a shuffle. Partitions of the usual 64 MB
    # would not fit a task's memory and would be written out and read again.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    # What turns out to be small while a job runs is broadcast through the driver. Jobs of many joins would send it
    # hundreds of megabytes, as each join may take the usual 10 MB.
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1m")
    # Ids and repeated names take some 25 times less room in Parquet than in memory. Judged by its file size, a table
    # of millions of tasks would pass as small and be sent to the driver and on to every executor in each join.
    spark.conf.set("spark.sql.sources.fileCompressionFactor", "25")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a local master with no folder configured (tests, a laptop) a private
    folder is created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="hourglass-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    return os.path.join(checkpoint_dir(spark), "hourglass-output")


def new_output_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job; runs never overwrite each other."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def cut(df):
    """Materialises ``df`` in the checkpoint folder and returns it with a short lineage.

    Used between the phases of multi-step jobs so that later phases plan
    against a scan instead of re-analysing (and on failure recomputing) the
    whole history; the data survives the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df):
    """Like ``cut``, for tables that grow with the ledger: as Parquet they take a fraction of a checkpoint's room."""
    path = new_output_path(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
