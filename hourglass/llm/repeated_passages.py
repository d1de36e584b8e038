"""Removes passages that occur more than once: every word in a run of words that also starts elsewhere.

Almost all windows of consecutive words are unique, so a count-min sketch sorts them out first. What is counted
for a window is its anchor: of the shorter runs inside it, the one with the smallest hash. Equal windows have
equal anchors at different places, so an anchor's estimated count is never below its windows' true count, while
neighbouring windows mostly share an anchor and there is far less to count. Partitions send the cells they
touched, merged by block. A second pass groups, by a 128-bit digest, exactly those windows whose anchor may
repeat, so a crowded sketch costs time but never changes a result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourglass.llm import common

U64 = np.uint64
ROWS = 2
#: Cells for each expected anchor, and the most cells of a sketch row: 128 MB as a broadcast of one bit each.
CELLS_PER_ANCHOR, MOST_CELLS = 8, 1 << 30
BLOCK = 1 << 20
#: What is known of a window that a batch sends: nothing yet, that it repeats in the batch, or a settled stretch.
OPEN, ANNOUNCED, SETTLED = 0, 1, 2
#: Anchors that a task gathers before it sends their cells.
ANCHORS_AT_ONCE = 4_000_000
#: Text that is taken apart at a time, in bytes.
BATCH_BYTES = 1 << 21
#: Odd multipliers with their powers and inverse powers modulo 2**64, for hashes of byte and word ranges.
BYTES, WORDS = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(count, base, U64)), np.cumprod(np.full(count, pow(base, -1, 1 << 64), U64))


BYTE_POWERS, WORD_POWERS = powers(BYTES, 1 << 21), powers(WORDS, 1 << 20)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts in turn, and how many words each text has."""
    split = [b" ".join(text.encode().split()) for text in texts]
    data = np.frombuffer(b" ".join(x for x in split if x), np.uint8)
    counts = np.array([x.count(b" ") + 1 if x else 0 for x in split], np.int64)
    if not len(data):
        return np.zeros(0, U64), counts
    up, down = BYTE_POWERS if len(data) <= len(BYTE_POWERS[0]) else powers(BYTES, len(data))
    total = np.append(U64(0), np.cumsum((data.astype(U64) + U64(1)) * up[:len(data)]))
    stops = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.append(0, stops[:-1] + 1)
    return common.mix((total[stops] - total[starts]) * down[starts] + (stops - starts).astype(U64)), counts


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, by the run's first word."""
    if len(words) < length:
        return np.zeros(0, U64)
    up, down = WORD_POWERS if len(words) <= len(WORD_POWERS[0]) else powers(WORDS, len(words))
    total = np.append(U64(0), np.cumsum(words * up[:len(words)]))
    return common.mix((total[length:] - total[:-length]) * down[:len(words) - length + 1])


def sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` over each ``width`` neighbours, by doubling."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out, have = reduce(out[:-step], out[step:]), have + step
    return out


class Windows:
    """The windows of a batch of texts, with the anchor of each."""

    def __init__(self, texts: list[str], width: int):
        self.words, self.counts = word_hashes(texts)
        self.width, self.short = width, (width + 2) // 3
        first = np.cumsum(self.counts) - self.counts
        per_text = np.maximum(self.counts - width + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), per_text)
        self.start = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        self.at = np.repeat(first, per_text) + self.start
        self.runs = run_hashes(self.words, self.short) | U64(1)
        self.anchor = (sliding(np.minimum, self.runs, width - self.short + 1)[self.at] if len(self.at) else np.zeros(0, U64))

    def anchors(self) -> np.ndarray:
        """The hash of every run that is the smallest in some window, once for each place."""
        if not len(self.at):
            return self.anchor
        across = self.width - self.short
        smallest = np.zeros(len(self.runs) + 2 * across, U64)
        smallest[across + self.at] = self.anchor
        return self.runs[sliding(np.maximum, smallest, across + 1)[:len(self.runs)] == self.runs]


def cell(hashes: np.ndarray, row: int, cells: int) -> np.ndarray:
    return common.mix(hashes + U64(row)) & U64(cells - 1)


def may_repeat(docs: DataFrame, width: int) -> tuple[Broadcast, int]:
    """One bit for each cell of the merged sketch, set where it counted two or more; and the cells in a row."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = min(MOST_CELLS, max(BLOCK, 1 << math.ceil(math.log2(CELLS_PER_ANCHOR * (size / 75 + 1)))))

    def touched(anchors: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for row in range(ROWS):
            at, counts = np.unique(cell(np.concatenate(anchors), row, cells), return_counts=True)
            blocks = (at // U64(BLOCK)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:]):
                yield pa.record_batch({"block": pa.array([row * (cells // BLOCK) + int(blocks[a])], pa.int64()),
                                       "cells": pa.array([(at[a:b] % U64(BLOCK)).astype("<u4").tobytes()]),
                                       "counts": pa.array([np.minimum(counts[a:b], 255).astype(np.uint8).tobytes()])})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in common.small_batches([batch], "text", BATCH_BYTES):
                held.append(Windows(part["text"].to_pylist(), width).anchors())
            if sum(map(len, held)) > ANCHORS_AT_ONCE:
                yield from touched(held)
                held = []
        if held:
            yield from touched(held)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, None
        for batch in batches:
            for now, at, counts in zip(*(batch[k].to_pylist() for k in ("block", "cells", "counts"))):
                if now != block:
                    if block is not None:
                        yield repeated(block, total)
                    block, total = now, np.zeros(BLOCK, np.int32)
                at = np.frombuffer(at, "<u4")
                total[at] = np.minimum(total[at] + np.frombuffer(counts, np.uint8), 255)
        if block is not None:
            yield repeated(block, total)

    def repeated(block: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"block": pa.array([block], pa.int64()), "bits": pa.array([np.packbits(total > 1).tobytes()])})

    parts = docs.select("text").mapInArrow(count, "block long, cells binary, counts binary")
    blocks = parts.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block long, bits binary")
    bits = np.zeros(ROWS * cells // 8, np.uint8)
    for block, found in blocks.collect():
        bits[block * BLOCK // 8:(block + 1) * BLOCK // 8] = np.frombuffer(found, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bits), cells


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``id, text_key, spans``: for each text, where windows start that also start elsewhere.

    ``docs`` has ``id, text_key, text``. A span is a first and a last start, packed into one long.
    """
    sketch, cells = may_repeat(docs, width)

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.small_batches(batches, "text", BATCH_BYTES):
            w = Windows(batch["text"].to_pylist(), width)
            may = np.ones(len(w.at), bool)
            for row in range(ROWS):
                at = cell(w.anchor, row, cells) + U64(row * cells)
                may &= sketch.value[at >> U64(3)] & (U64(128) >> (at & U64(7))).astype(np.uint8) > 0
            may = np.flatnonzero(may)
            if not len(may):
                continue
            high, low = run_hashes(w.words, width)[w.at[may]], run_hashes(common.mix(w.words), width)[w.at[may]]
            order = np.lexsort((low, high))
            high, low, may = high[order], low[order], may[order]
            same = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
            # A window that this batch has several times is settled here. One copy of it is still sent, to
            # settle those elsewhere, so a very common window makes one row for each batch.
            settled, sent = np.append(same, False) | np.append(False, same), np.append(True, ~same)
            yield rows(batch, w, may[sent], may[sent], high[sent], low[sent], np.where(settled[sent], ANNOUNCED, OPEN))
            known = np.sort(may[settled])
            if len(known):
                new = np.append(True, (np.diff(known) > 1) | (np.diff(w.text[known]) > 0))
                first, last = known[new], known[np.append(new[1:], True)]
                # Settled stretches travel along under keys of their own.
                yield rows(batch, w, first, last, common.mix(w.anchor[first] + w.at[first].astype(U64)),
                           common.mix(w.at[first].astype(U64)), np.full(len(first), SETTLED))

    def rows(batch, w, first, last, high, low, state) -> pa.RecordBatch:
        text = pa.array(w.text[first])
        return pa.record_batch({
            "id": batch["id"].take(text), "text_key": batch["text_key"].take(text),
            "span": pa.array(w.start[first] << 32 | w.start[last]), "high": pa.array(high.view(np.int64)),
            "low": pa.array(low.view(np.int64)), "state": pa.array(state.astype(np.int8))})

    found = docs.mapInArrow(candidates, "id long, text_key long, span long, high long, low long, state byte")
    found = found.withColumn("starts", F.count("*").over(Window.partitionBy("high", "low")))
    found = found.where((F.col("state") == SETTLED) | (F.col("state") == OPEN) & (F.col("starts") > 1))
    return found.groupBy("id", "text_key").agg(F.collect_list("span").alias("spans"))


def without_words(text: bytes, stays: np.ndarray) -> bytes:
    """Cuts each run of words that don't stay, up to the next word that does; all other white space is kept."""
    starts = [word.start() for word in re.finditer(common.WORD.encode(), text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], stays, [True]]))).tolist()
    starts.append(len(text))
    kept, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        kept.append(text[at:starts[first]])
        at = starts[after]
    return b"".join(kept) + text[at:]


def remove_repeats(docs: DataFrame, window_words: int = 35, id_col: str = "doc_id", text_col: str = "text",
                   keep: tuple[str, ...] = (), layout: bool = False) -> DataFrame:
    """Removes every word covered by a window of ``window_words`` words that also starts anywhere else.

    Returns ``doc_id, kept_text`` (the words left, joined by one space) ``, n_words, n_removed`` for every row, and
    with ``keep`` a struct ``row`` of those columns as they were. With ``layout``, ``kept_text`` is the text as it was,
    line breaks and indentation included, with only the passages cut out. Windows lie within one text and are judged on
    the input, so all copies of a passage go, also inside one text. A null, empty or shorter text loses nothing;
    of repeated rows with enough words nothing stays. Rows without an id are treated like others. An empty table
    gives an empty result.
    """
    common.text_session(docs.sparkSession)
    row = F.struct(*[docs[name] for name in keep] or [F.lit(None).alias("none")])
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), row.alias("row"))
    rows = rows.withColumn("id", F.coalesce("doc_id", F.lit(0))).withColumn("text_key", F.xxhash64("text"))
    spans = repeated_windows(rows.select("id", "text_key", "text"), window_words)
    schema = StructType([StructField("doc_id", LongType()), StructField("kept_text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType()), rows.schema["row"]])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["spans"]):
                written = text.encode()
                words = written.split()
                counts.append(len(words))
                left = len(words)
                if found.is_valid:
                    span = found.values.to_numpy()
                    change = np.bincount(span >> 32, minlength=len(words) + 1)
                    change -= np.bincount((span & 0xFFFFFFFF) + window_words, minlength=len(words) + 1)
                    stays = np.cumsum(change)[:-1] == 0
                    left = int(stays.sum())
                    if layout:
                        written = without_words(written, stays)
                    else:
                        words = list(compress(words, stays.tolist()))
                kept.append((written if layout else b" ".join(words)).decode())
                removed.append(counts[-1] - left)
            yield pa.record_batch([batch["doc_id"], pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                                   pa.array(removed, pa.int64()), batch["row"]], names=schema.names)

    joined = rows.join(spans, ["id", "text_key"], "left").select("doc_id", "text", "spans", "row").mapInArrow(cut, schema)
    return joined if keep else joined.drop("row")
