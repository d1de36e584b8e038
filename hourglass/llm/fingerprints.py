"""Document fingerprints that tell how much two versions share: invertible Bloom lookup sketches.

A text is cut into short paragraphs at places that its own bytes decide, so an edit changes only the paragraphs
it touches. Each paragraph's digest is added to three cells of a small table. Subtracting two tables cancels
what the texts share; peeling the cells that hold a single digest then lists the digests on either side. A
table too small for the difference fails to peel and is retried four times as large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm import common

#: Cells of a published fingerprint and of the first attempt to compare two texts: two for each of three hashes.
CELLS = 6
GROWTH = 4
U64 = np.uint64
#: An odd multiplier and its inverse modulo 2**64, for hashes of byte ranges.
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(1 << 21, BASE, U64))
INVERSES = np.cumprod(np.full(1 << 21, pow(BASE, -1, 1 << 64), U64))


class Sketch:
    """Cells of many texts' tables side by side: how many digests each has, their sum and their checks' sum."""

    def __init__(self, cells: int):
        self.count = np.zeros(cells, np.int64)
        self.key, self.check = np.zeros(cells, U64), np.zeros(cells, U64)

    def add(self, at: np.ndarray, digests: np.ndarray, sign: np.ndarray | int = 1) -> None:
        sign = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
        np.add.at(self.count, at, sign)
        np.add.at(self.key, at, digests * sign.view(U64))
        np.add.at(self.check, at, common.mix(digests ^ U64(BASE)) * sign.view(U64))

    def minus(self, other: Sketch) -> Sketch:
        left = Sketch(0)
        left.count, left.key, left.check = self.count - other.count, self.key - other.key, self.check - other.check
        return left


def cells_of(digests: np.ndarray, start: np.ndarray, size: int) -> list[np.ndarray]:
    """The three cells of each digest, one in each third of a table of ``size`` cells that begins at ``start``."""
    third = size // 3
    return [start + k * third + (common.mix(digests + U64(k)) % U64(third)).astype(np.int64) for k in range(3)]


def paragraphs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all paragraphs, and the number of the text that each belongs to.

    A paragraph ends after a line feed, after white space in one of four contexts of the two bytes before it,
    and after any byte in one of 128 contexts. A paragraph's further copies in a text count as others.
    """
    encoded = [text.encode() for text in texts]
    found, owners = [], []
    group, size, first = [], 0, 0
    for number, data in enumerate([*encoded, None]):
        if data is None or size + len(data) > 1 << 20 and group:
            digests, owner = _paragraphs(group)
            found.append(digests)
            owners.append(owner + first)
            group, size, first = [], 0, number
        if data is not None:
            group.append(data)
            size += len(data)
    digests, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    new = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))[:len(digests)]
    at = np.arange(len(digests))
    copy = at - np.maximum.accumulate(np.where(new, at, 0))
    return common.mix(digests + copy.astype(U64) * U64(BASE)), owner


def _paragraphs(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x in group])
    data = np.frombuffer(b"".join(group), np.uint8)
    if not len(data):
        return np.zeros(0, U64), np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    context = np.zeros(len(data), np.uint32)
    context[2:] = (wide[2:] * 0x9E3779B1 + wide[1:-1] * 0x85EBCA6B + wide[:-2] * 0xC2B2AE35) >> 16
    cut = (data == 10) | (data == 32) & (context & 3 == 0) | (context & 127 == 0)
    ends = np.cumsum(sizes)
    cut[ends[sizes > 0] - 1] = True
    stops = np.flatnonzero(cut) + 1
    starts = np.append(0, stops[:-1])
    powers, inverses = POWERS, INVERSES
    if len(data) > len(powers):
        powers = np.cumprod(np.full(len(data), BASE, U64))
        inverses = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), U64))
    total = np.append(U64(0), np.cumsum((data.astype(U64) + U64(1)) * powers[:len(data)]))
    return common.mix((total[stops] - total[starts]) * inverses[starts]), np.searchsorted(ends, starts, side="right")


def fingerprint_strings(parts: tuple[np.ndarray, np.ndarray], n: int) -> list[str]:
    """Each text's smallest table in hexadecimal, cell by cell: count, digest sum, check sum."""
    digests, owner = parts
    sketch = Sketch(n * CELLS)
    for at in cells_of(digests, owner * CELLS, CELLS):
        sketch.add(at, digests)
    cells = np.empty(n * CELLS, np.dtype([("count", ">u4"), ("key", ">u8"), ("check", ">u4")]))
    cells["count"], cells["key"], cells["check"] = sketch.count, sketch.key, sketch.check >> U64(32)
    data, width = cells.tobytes().hex(), CELLS * 32
    return [data[k * width:(k + 1) * width] for k in range(n)]


def peel(sketch: Sketch, size: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lists what each difference table holds: whether all came out, and how many digests on either side."""
    plus, minus = np.zeros(tables, np.int64), np.zeros(tables, np.int64)
    while True:
        single = np.flatnonzero(np.abs(sketch.count) == 1)
        sign = sketch.count[single]
        digests = sketch.key[single] * sign.view(U64)
        pure = common.mix(digests ^ U64(BASE)) * sign.view(U64) == sketch.check[single]
        table, digests, sign = single[pure] // size, digests[pure], sign[pure]
        if not len(digests):
            break
        order = np.lexsort((digests, table))
        once = order[np.append(True, (np.diff(digests[order]) != 0) | (np.diff(table[order]) != 0))]
        table, digests, sign = table[once], digests[once], sign[once]
        plus += np.bincount(table[sign > 0], minlength=tables)
        minus += np.bincount(table[sign < 0], minlength=tables)
        for at in cells_of(digests, table * size, size):
            sketch.add(at, digests, -sign)
    rest = (sketch.count != 0) | (sketch.key != 0) | (sketch.check != 0)
    return ~rest.reshape(tables, size).any(axis=1), plus, minus


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """For each of ``n`` pairs of texts, the share of their paragraphs that they have in common (1 if both are empty)."""
    both = np.bincount(a[1], minlength=n) + np.bincount(b[1], minlength=n)
    differ, open_, size = np.zeros(n, np.int64), np.arange(n), CELLS
    while len(open_):
        place = np.full(n, -1)
        place[open_] = np.arange(len(open_))
        sketches = []
        for digests, owner in (a, b):
            held = place[owner] >= 0
            sketches.append(sketch := Sketch(len(open_) * size))
            for at in cells_of(digests[held], place[owner[held]] * size, size):
                sketch.add(at, digests[held])
        done, plus, minus = peel(sketches[0].minus(sketches[1]), size, len(open_))
        differ[open_[done]] = (plus + minus)[done]
        open_, size = open_[~done], size * GROWTH
    return np.where(both > 0, 1 - differ / np.maximum(both, 1), 1.0)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints each text and an edited copy of it, and compares both with the original.

    The copy has its last half replaced by the beginning of the next document, in descending order of id; after
    the last comes the first. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next`` for every row; likeness is from 0 to 1. A null text is empty, and two empty texts
    are fully alike. Rows without an id come last; rows that share an id are ordered by text. A single row is its
    own next. An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    spark = common.text_session(docs.sparkSession)
    rows = common.texts(docs, id_col, text_col)
    ids = rows.select("doc_id")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ids.count() // 4096)
    part = common.id_ranges(ids, "doc_id", parts)
    # The first row of each range also goes, as a successor only, to the range above it.
    tops = sorted(tuple(r) for r in ids.withColumn("part", part).groupBy("part").agg(F.max("doc_id")).collect())
    heads = [(tops[k - 1][1], tops[k][0]) for k in range(len(tops))]
    heads = spark.createDataFrame(heads, "head_id long, goes_to int")
    rows = rows.withColumn("part", part).join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head_id")), "left")
    own = F.struct(F.col("part"), F.lit(False).alias("extra"))
    rows = rows.select("doc_id", "text", F.explode(F.when(F.col("goes_to") >= 0, F.array(own, F.struct(
        F.col("goes_to").alias("part"), F.lit(True).alias("extra")))).otherwise(F.array(own))).alias("to"))
    rows = (rows.select("doc_id", "text", "to.part", "to.extra").repartition(parts, "part")
            .sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), "text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = []
        for batch in batches:
            listed = before + list(zip(*(batch[k].to_pylist() for k in ("doc_id", "text", "part", "extra"))))
            before = listed[-1:]
            pairs = [(a, b) for a, b in zip(listed, listed[1:]) if a[2] == b[2] and not a[3]]
            if pairs:
                yield compared([a[0] for a, _ in pairs], [a[1] for a, _ in pairs], [b[1] for _, b in pairs])

    return rows.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                "edited_fingerprint string, near_edited double, near_next double")


def compared(ids: list[int], texts: list[str], following: list[str]) -> pa.RecordBatch:
    n, copies = len(ids), [edited(a, b) for a, b in zip(texts, following)]
    own, changed, after = paragraphs(texts), paragraphs(copies), paragraphs(following)
    return pa.record_batch({
        "doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array([len(x) for x in texts], pa.int64()),
        "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in copies],
        "fingerprint": fingerprint_strings(own, n), "edited_fingerprint": fingerprint_strings(changed, n),
        "near_edited": likeness(own, changed, n), "near_next": likeness(own, after, n)})
