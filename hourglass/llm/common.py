"""Steps that several text operators share."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass import session

#: White space between words: space, tab, line feed, vertical tab, form feed and carriage return.
#: ``bytes.split()`` splits on exactly these.
WORD = r"[^\x20\x09-\x0D]+"

#: A key that holds at least this share of all rows is joined by broadcast, so there are at most
#: ``1 / HOT_SHARE`` such keys whatever the size of the data.
HOT_SHARE = 1 / 5000


def text_session(spark: SparkSession) -> SparkSession:
    """Session settings for whole texts: small Arrow batches keep workers' memory flat."""
    session.prepare(spark)
    session.checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return text_session(spark).read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` of every row; a null text reads as empty. Other columns are left out."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; the fast path is for texts in which every character is one byte."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, upper, lower))


def crc_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size_col: str) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key`` in ``groups``, safe when a few keys hold most rows.

    ``size_col`` is the number of ``rows`` with that key. Keys above ``HOT_SHARE`` of all rows are few by
    arithmetic, so they are broadcast and their rows stay where they are; the rest shuffles evenly. Both
    inputs are read twice and should be materialised.
    """
    total = groups.agg(F.sum(size_col)).first()[0] or 0
    is_hot = F.col(size_col) >= max(2, total * HOT_SHARE)
    hot, others = groups.where(is_hot), groups.where(~is_hot)
    few = F.broadcast(hot)
    spread = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(spread.join(others, key))


def drop_texts(docs: DataFrame, dropped: DataFrame, digest: Column, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the pairs of ``doc_id`` and ``text_sha256`` in ``dropped``; ``digest`` is that of a row of ``docs``.

    Another text with the same id stays. A missing id counts as a value like any other.
    """
    named = dropped.select(F.col("doc_id").alias("_dropped_id"), F.col("text_sha256").alias("_dropped_text")).distinct()
    return docs.join(named, docs[id_col].eqNullSafe(named["_dropped_id"]) & (digest == named["_dropped_text"]), "left_anti")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node it is linked to.

    Alternates the two star operations on the edges: each node's larger neighbours are moved to its
    smallest neighbour, then its smaller ones. Edges never grow in number beyond nodes plus links, and
    chains shorten geometrically. Each round is checkpointed; only one row of totals reaches the driver.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m"))

    edges = session.cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    totals = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(*totals).first()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        low = smallest(large)
        edges = session.cut(large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(low.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        now = edges.agg(*totals).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def small_batches(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that ``column`` holds about ``limit`` bytes in each (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(np.frombuffer(batch[column].buffers()[1], np.int32, batch.num_rows + 1 + batch[column].offset)[
            batch[column].offset:])
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def large_batches(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Joins batches until ``column`` holds ``limit`` bytes; large batches are cut first, so few hold much more."""
    held, size = [], 0
    for batch in small_batches(batches, column, max(1, limit // 4)):
        held.append(batch)
        size += batch[column].nbytes
        if size >= limit:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def strung(packed: list[bytes], order: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strings of packed 32-bit ids, joined in the given order, and where each ends in the result, in bytes."""
    size = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    length = size[order]
    ends = np.cumsum(length)
    starts = (np.cumsum(size) - size)[order]
    at = np.arange(length.sum()) + np.repeat(starts - (ends - length), length)
    return np.frombuffer(b"".join(packed), "<u4")[at].tobytes(), 4 * ends


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def id_ranges(rows: DataFrame, key: str, count: int) -> Column:
    """The number, from 0 to ``count - 1``, of a range of ``key`` values with about equally many rows.

    The bounds come from approximate percentiles, so the driver holds one number for each range; rows without
    a key are in the first range.
    """
    cuts = rows.agg(F.percentile_approx(key, [k / count for k in range(1, count)] or [0.5], 10_000)).first()[0] or []
    bounds = np.unique(np.array(cuts if count > 1 else [], np.int64))

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        found = np.searchsorted(bounds, ids.where(known, 0).astype("int64"), side="left")
        return pd.Series(np.where(known, found, 0), dtype="int32")

    return place(key)
