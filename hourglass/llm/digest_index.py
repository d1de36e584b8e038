"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is reduced to one row per digest,
anti-joined with the index by sort-merge, and the new digests are appended; the index itself never shuffles,
so a batch costs a pass over its own texts and a read of the index. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass import session
from hourglass.llm import common

COLUMNS = "digest binary, keep_id long"


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that stays.

    ``name`` is the table in the session's catalog; it is created in ``path`` if it doesn't exist yet.
    ``buckets`` is fixed at creation: about one for each 200 MB the index is expected to reach.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        common.text_session(spark)
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        if not spark.catalog.tableExists(name):
            self._append(spark.createDataFrame([], COLUMNS))

    def _append(self, entries: DataFrame) -> None:
        (entries.repartition(self.buckets, "digest").write.mode("append").format("parquet").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Adds the texts of ``docs`` and returns a decision for every row.

        Returns ``doc_id``, ``keep_id`` (the document that stays for this text: the one indexed earlier, else
        the largest id in this batch), ``group_size`` (rows of this batch with the text), ``kept`` and
        ``text_sha256``. Texts are equal if they are identical once A-Z are in lower case. A null text counts
        as empty, and empty texts equal each other. Rows that repeat an id and text are one document and share
        its decision. Rows without an id give way to any row with one; where a text has no id at all, ``keep_id``
        is null and all its rows stay. An empty table adds nothing. Other columns of ``docs`` are ignored.
        """
        text = common.texts(docs, id_col, text_col)
        rows = session.cut(text.select("doc_id", F.unhex(F.sha2(common.ascii_lower(F.col("text")), 256)).alias("digest")))
        groups = session.cut(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
        self._append(groups.join(self.spark.table(self.name).hint("merge"), "digest", "left_anti").select("digest", "keep_id"))
        settled = session.cut(groups.drop("keep_id").join(self.spark.table(self.name).hint("merge"), "digest"))
        return common.join_groups(rows, settled, "digest", "group_size").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))
