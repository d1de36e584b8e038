"""Mines hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Every vector is stored with its angles to a few reference directions, in windows of vectors that lie close
together. For an anchor, the triangle inequality on the sphere turns the angles of a window into an interval of
cosines, and the vectors' lengths turn that into bounds of their scores. Only windows whose bounds overlap the
scores that are still wanted are scored, in integers.

Anchors are handled in blocks of bounded size, each against all windows, so neither a task nor the driver ever
holds more than one block. A window holds ``WINDOW_ROWS`` vectors.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass import session
from hourglass.llm import common

#: Components are scored as whole multiples of 1 / SCALE.
SCALE = 256
REFERENCES = 12
WINDOW_ROWS = 512
BLOCK_ANCHORS = 2048
#: Candidates that a task gathers before it sorts out the best.
GATHERED = 500_000
#: Larger scores aren't exact in doubles; they are cut to what 64 bits hold.
LARGEST = float(2 ** 63 - 1024)


def usable(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` of the rows that have all of them, with finite components only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(rows[id_col].cast("long").alias("id"), rows[label_col].cast("long").alias("label"),
                        rows[vector_col].cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite))


def matrix(vectors: pa.Array | list, width: int) -> np.ndarray:
    """Scaled whole components, one row per vector; shorter vectors end in zeros."""
    rows = vectors.to_pylist() if isinstance(vectors, pa.Array) else vectors
    made = np.zeros((len(rows), width))
    for k, row in enumerate(rows):
        made[k, :len(row)] = row
    return np.floor(SCALE * made)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each direction; a zero vector's is 0, which does no harm as its scores are 0."""
    size = np.outer(lengths(vectors), lengths(directions))
    cosines = np.divide(vectors @ directions.T, size, out=np.ones_like(size), where=size > 0)
    return np.arccos(np.clip(cosines, -1, 1))


def build_windows(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """One row per window: its vectors, and the ranges of their angles and lengths."""
    width = directions.shape[1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = angles(matrix(batch["vector"], width), directions)
            yield pa.record_batch([*batch.columns, pa.array(found.argmin(1)), pa.array(found.min(1))],
                                  names=["id", "label", "vector", "near", "angle"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            ids = np.array(batch["id"])
            new = np.r_[ids[:1] != last, ids[1:] != ids[:-1]]  # repeated rows are neighbours here
            last = ids[-1] if len(ids) else last
            ids, labels, rows = ids[new], np.array(batch["label"])[new], matrix(batch["vector"], width)[new]
            for start in range(0, len(ids), WINDOW_ROWS):
                part = slice(start, start + WINDOW_ROWS)
                found, size = angles(rows[part], directions), lengths(rows[part])
                yield pa.record_batch([[x] for x in (
                    ids[part].tobytes(), labels[part].tobytes(), rows[part].astype(np.float32).tobytes()
                    if np.abs(rows[part]).max(initial=0) < 2 ** 24 else rows[part].tobytes(),
                    found.min(0), found.max(0), size.min(), size.max())], names=names)

    kinds = ["ids binary", "labels binary", "vectors binary", "nearest array<double>", "farthest array<double>",
             "shortest double", "longest double"]
    names = [kind.split()[0] for kind in kinds]
    placed = vectors.mapInArrow(place, "id long, label long, vector array<double>, near long, angle double")
    return placed.repartitionByRange("near", "angle", "id").sortWithinPartitions("near", "angle", "id").mapInArrow(pack, ", ".join(kinds))


@dataclass
class Wanted:
    """Searches: rows of the same or another label than ``labels``, with scores from ``lowest`` to ``highest``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    same_label: bool

    def at(self, chosen: np.ndarray) -> Wanted:
        return Wanted(*[getattr(self, x.name)[chosen] for x in fields(self)[:-1]], self.same_label)


def score_bounds(found: np.ndarray, size: np.ndarray, nearest, farthest, shortest: float, longest: float):
    """Lowest and highest possible score of a window's vectors for vectors with angles ``found`` and lengths ``size``.

    Two vectors are at least as far apart as their angles to a direction differ, and at most as far as these add
    up to, on the shorter way round. The bounds are widened by more than the rounding of angles can amount to.
    """
    least = np.maximum(np.maximum(found - farthest, nearest - found), 0).max(1)
    most = np.minimum(found + farthest, 2 * math.pi - found - nearest).min(1)
    high, low = np.cos(np.minimum(least, math.pi)), np.cos(np.clip(most, 0, math.pi))
    slack = 1 + 1e-6 * size * longest
    return (size * low * np.where(low > 0, shortest, longest) - slack, size * high * np.where(high > 0, longest, shortest) + slack)


def best_rows(windows: DataFrame, wanted: Wanted, directions: np.ndarray, count: int) -> DataFrame:
    """``search, rank, id, score``: the first ``count`` rows of every search, best scores first, ties by id."""
    shared = windows.sparkSession.sparkContext.broadcast((wanted, directions))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, directions = shared.value
        found, size = angles(wanted.vectors, directions), lengths(wanted.vectors)
        lowest = wanted.lowest.copy()
        best = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        gathered, waiting = [], 0
        for window in (row for batch in batches for row in batch.to_pylist()):
            low, high = score_bounds(found, size, *[window[x] for x in ("nearest", "farthest", "shortest", "longest")])
            chosen = np.flatnonzero((high >= lowest) & (low <= wanted.highest))
            if not len(chosen):
                continue
            ids, labels = (np.frombuffer(window[x], np.int64) for x in ("ids", "labels"))
            kind = np.float32 if len(window["vectors"]) == 4 * len(ids) * directions.shape[1] else np.float64
            rows = np.frombuffer(window["vectors"], kind).astype(np.float64).reshape(len(ids), -1)
            part = wanted.at(chosen)
            scores = np.clip(part.vectors @ rows.T, -LARGEST, LARGEST)
            fits = (scores >= lowest[chosen][:, None]) & (scores <= part.highest[:, None])
            fits &= ((part.labels[:, None] == labels) == part.same_label) & (part.ids[:, None] != ids)
            search, row = np.nonzero(fits)
            gathered.append((chosen[search], scores[search, row], ids[row]))
            waiting += len(search)
            if waiting > GATHERED:
                best, lowest = first_of_each([best, *gathered], count, wanted.lowest)
                gathered, waiting = [], 0
        best, _ = first_of_each([best, *gathered], count, wanted.lowest)
        yield pa.record_batch([pa.array(best[0]), pa.array(best[1].astype(np.int64)), pa.array(best[2])], names=["search", "score", "id"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    merged = windows.mapInArrow(run, "search long, score long, id long").withColumn("rank", F.row_number().over(order))
    return merged.where(F.col("rank") <= count)


def first_of_each(parts, count: int, lowest: np.ndarray):
    """The ``count`` best candidates of every search, and the score that a better one now has to reach."""
    search, score, ids = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((ids, -score, search))
    search, score, ids = search[order], score[order], ids[order]
    first = np.searchsorted(search, search)
    place = np.arange(len(search)) - first
    last, lowest = place == count - 1, lowest.copy()
    lowest[search[last]] = score[last]
    kept = place < count
    return [search[kept], score[kept], ids[kept]], lowest


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all rows that are anchors.

    A score is the integer product of two vectors with components in whole 256ths. The positives of an anchor are
    its best rows of the same label. For each, the negatives are the best rows of other labels whose score is at
    least ``least_percent`` of the positive's and at most the positive's; there are none for a negative score.
    ``is_anchor`` is a condition on ``id``. Ties are settled by the smaller id.

    Rows without an id, label or vector, or with a component that is null or not finite, take no part; repeated
    rows count once; shorter vectors end in zeros; an empty table gives an empty result. Scores from 2**53 on are
    rounded. Other columns are ignored.
    """
    spark = common.text_session(rows.sparkSession)
    vectors = usable(rows, id_col, vector_col, label_col)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).collect()
    directions = matrix([row.vector for row in sample] or [[1.0]], width)
    windows = session.cut(build_windows(vectors, directions))
    anchors = vectors.where(is_anchor).dropDuplicates(["id"])
    parts = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    anchors = session.cut(anchors.repartition(parts, "id"))
    path = session.new_output_path(spark, "hard_negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(os.path.join(path, "block=-1"))
    for number, block in enumerate(batched(anchors.toLocalIterator(), BLOCK_ANCHORS)):
        ids, labels = (np.array([row[k] for row in block], np.int64) for k in range(2))
        unbounded = np.full(len(ids), np.inf)
        searches = Wanted(ids, labels, matrix([row.vector for row in block], width), -unbounded, unbounded, same_label=True)
        found = best_rows(windows, searches, directions, positives).where("score >= 0").collect()
        if not found:
            continue
        of, scores = np.array([row.search for row in found]), np.array([row.score for row in found], np.float64)
        pairs = searches.at(of)
        pairs.lowest, pairs.highest, pairs.same_label = np.ceil(scores * least_percent / 100 - 1e-6), scores, False
        known = spark.createDataFrame([(k, int(ids[row.search]), row.id, row.score) for k, row in enumerate(found)],
                                      "search long, anchor_id long, positive_id long, positive_score long")
        made = best_rows(windows, pairs, directions, negatives).join(F.broadcast(known), "search")
        (made.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score")).write.parquet(os.path.join(path, f"block={number}")))
    return spark.read.schema(schema).parquet(path).select(*[x.split()[0] for x in schema.split(", ")])
