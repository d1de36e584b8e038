"""Scores texts with a context-mixing language model: bit predictions from hashed contexts, mixed logistically.

A text is its words, each followed by a space, and an end sign. Each byte is a path of binary choices, short for
frequent bytes. For each choice, counts say how often training texts took either way after the same last one to four
bytes, which may reach into the word before, after the same beginning of the word, and after that beginning and the
end of the word before. A small network, whose weights depend on how much evidence there is, mixes the predictions; it
learns from all occurrences in training, each predicted as if training had lacked it, and a calibration table refines
the result. A word's probability is the product of its choices' probabilities.

The end of a word is all of it if it is short, as many function words are, and else its last byte. Equal pairs of such
an end and a word are computed once, with the number of their occurrences. Texts are cut into words once and kept in
chunks: each has its different pairs in order, and its texts as numbers of pairs. The pairs of all chunks are merged by
range into blocks, and each chunk gets back the scores of its pairs in the same order.

All pairs that share the end and a beginning are neighbours in a block. Their common choices are computed once, and a
block counts its own contexts exactly; only those that go on in the next block are summed up across blocks. These exact
counts grow with the corpus; the other contexts are in tables of a fixed size.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass import session
from hourglass.llm import common

U64 = np.uint64
END = b"\n"
SPACE = 32
PREDICTORS = 6
#: Powers of two of the tables' slots for the last 1, 2, 3 and 4 bytes and for the beginning of the word.
TABLE_BITS = np.array([16, 20, 20, 21, 22])
PART = 1 << 15
#: Added to both counts of a choice.
PRIOR = 0.02
#: Classes of evidence, by the powers of four of the counts, for the beginning with and without the word before.
GATES = (6, 8)
CALIBRATED = 40
CHOICES_AT_ONCE, RATE = 16_384, 0.05
#: Pairs (at most 65,536) and bytes that a block holds, and text that a chunk holds, in bytes.
BLOCK_PAIRS, BLOCK_BYTES, CHUNK_BYTES = 8192, 400_000, 12_000_000
#: Blocks for which a task makes tables, and pairs of chunks that a task merges.
BLOCKS_PER_TASK, PAIRS_PER_RANGE = 200, 600_000
#: Pairs that each chunk names so that ranges can be made about equally large.
MARKS = 64
#: Stands for any word before, in counts of words alone.
ANY = b"\t"
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Bytes of the longest word that the next one sees as a whole.
SHORT = 3
BASE = 0x9E3779B97F4A7C15


@dataclass
class Code:
    """For each byte: how many choices lead to it, which nodes of the tree they are at, and the way taken; and with how
    many equal choices each two bytes begin."""

    length: np.ndarray
    start: np.ndarray
    node: np.ndarray
    way: np.ndarray
    alike: np.ndarray


def byte_tree(counts: np.ndarray) -> Code:
    """Halves the bytes, by weight, until each is alone. They keep their order, so sorted words have sorted choices."""
    weight = np.append(0, np.cumsum(counts + counts.sum() * 1e-6 + 1))
    paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    open_ranges, node = [(0, 256)], 0
    while open_ranges:
        low, high = open_ranges.pop()
        if high - low == 1:
            continue
        half = (weight[low] + weight[high]) / 2
        cut = low + 1 + int(np.abs(weight[low + 1:high] - half).argmin())
        for k in range(low, high):
            paths[k].append((node, int(k >= cut)))
        open_ranges += [(low, cut), (cut, high)]
        node += 1
    length = np.array([len(path) for path in paths])
    flat = np.array([step for path in paths for step in path])
    steps = np.full((256, length.max()), -1)
    steps[np.arange(length.max()) < length[:, None]] = flat @ [2, 1]
    alike = np.array([np.cumprod(steps == own, axis=1).sum(1) for own in steps])
    return Code(length, np.cumsum(length) - length, flat[:, 0].astype(U64) + U64(1), flat[:, 1].astype(bool), alike)


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and size of each word with its space, a hash of what precedes each byte in its word, and the words' hashes."""
    end = np.flatnonzero(data == SPACE)
    size = np.diff(end, prepend=-1)
    start = end + 1 - size
    within = np.arange(len(data)) - np.repeat(start, size)
    hashed = common.mix(data.astype(U64) + U64(1) + (within.astype(U64) << U64(8)))
    before = np.cumsum(hashed) - hashed
    return start, size, before - np.repeat(before[start], size), before[end] + hashed[end] - before[start]


def pair_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return common.mix(previous * U64(BASE)) + word


@dataclass
class Choices:
    """Choices in the second words of pairs: the slots that know about each, a key for the choice after the first word
    too, the way taken, the numbers of the first and the last pair that have it; and where those of each pair start."""

    slots: np.ndarray
    key: np.ndarray
    way: np.ndarray
    pair: np.ndarray
    last: np.ndarray
    first: np.ndarray

    def times(self, n: np.ndarray) -> np.ndarray:
        """How often each choice occurs if pairs occur ``n`` times."""
        before = np.append(0, np.cumsum(n)).astype(float)
        return before[self.last + 1] - before[self.pair]

    def along(self, values: np.ndarray) -> np.ndarray:
        """The sum of the choices' values for each pair."""
        size = len(self.first) + 1
        return np.cumsum(np.bincount(self.pair, values, size) - np.bincount(self.last + 1, values, size))[:-1]


def choices(text: bytes, code: Code, bits: np.ndarray = TABLE_BITS, merged: bool = False) -> Choices:
    """``text`` has what is known of the word before and the word of each pair, each followed by a space.

    ``merged`` lists what neighbours have in common once; the pairs must be different and in order.
    """
    data = np.frombuffer(text, np.uint8)
    start, size, begun, whole = hashed_words(data)
    begin, length = start[1::2], size[1::2]
    number = np.arange(len(length))
    skipped = depth = np.zeros(len(length), np.int64)
    if merged:
        begin, skipped, depth = common_beginnings(data, start, size, code)
        length = start[1::2] + length - begin
    pair = np.repeat(number, length)
    head = np.cumsum(length) - length
    byte = np.arange(len(pair)) + (begin - head)[pair]
    reach = byte - start[::2][pair]
    known = np.zeros(len(byte), U64)
    contexts = []
    for back in range(1, min(len(bits), 4) + 1):
        known = known * U64(257) + np.where(reach >= back, data[np.maximum(byte - back, 0)].astype(U64) + U64(1), U64(0))
        contexts.append(known)
    contexts += [begun[byte]] * (len(bits) > 4) + [pair_keys(whole[::2][pair], begun[byte])]
    way, step = code.length[data[byte]], code.start[data[byte]]
    way[head] -= skipped
    step[head] += skipped
    of = np.repeat(np.arange(len(byte)), way)
    step = np.arange(len(of)) + (step - np.cumsum(way) + way)[of]
    node = code.node[step] * U64(BASE)
    slots, offset = np.empty((len(bits), len(of)), np.int64), 0
    for k, context in enumerate(contexts, PREDICTORS - len(contexts)):
        context = common.mix(context + U64(k))
        key = context[of] + node * (context | U64(1))[of]
        if k < len(bits):
            slots[k] = (key >> U64(64 - bits[k])).astype(np.int64) + offset
            offset += 1 << int(bits[k])
    pair = pair[of]
    first = np.searchsorted(pair, number)
    return Choices(slots, key, code.way[step], pair, last_pairs(pair, first, depth) if merged else pair, first)


def common_beginnings(data: np.ndarray, start: np.ndarray, size: np.ndarray, code: Code) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each pair has in common with the one before: the first byte of its word that differs, how many choices in
    that byte don't, and how many in all."""
    whole = size[::2] + size[1::2]
    back = np.repeat(np.append(0, whole[:-1]), whole)
    differs = np.flatnonzero(data != data[np.arange(len(data)) - back])
    at = np.append(0, differs[np.searchsorted(differs, start[2::2])])
    word = start[1::2]
    same = at >= word
    same[0] = False
    skipped = np.where(same, code.alike[data[at], data[at - np.append(0, whole[:-1])]], 0)
    at = np.where(same, at, word)
    before = np.append(0, np.cumsum(code.length[data]))
    return at, skipped, before[at] - before[word] + skipped


def last_pairs(pair: np.ndarray, first: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last pair that has each choice, if pairs list only what comes after their first ``depth`` choices.

    A pair ends all choices of the one before from its own depth on. At each depth, choices end in the order in which
    they begin.
    """
    own = np.diff(np.append(first, len(pair)))
    ended = depth + own - np.append(depth[1:], 0)
    by = np.repeat(np.arange(len(own)), ended)
    begins = np.arange(len(pair)) + (depth - first)[pair]
    ends = np.arange(len(pair)) + (np.append(depth[1:], 0) - np.cumsum(ended) + ended)[by]
    kind = np.uint16 if begins.max(initial=0) < 1 << 16 else np.int64
    last = np.empty_like(pair)
    last[np.argsort(begins.astype(kind), kind="stable")] = by[np.argsort(ends.astype(kind), kind="stable")]
    return last


@dataclass
class Mixer:
    """Weights by gate and predictor, and how often 1 came true in each class of mixed predictions."""

    weights: np.ndarray
    seen: np.ndarray
    ones: np.ndarray

    @classmethod
    def new(cls) -> Mixer:
        return cls(np.full((math.prod(GATES), PREDICTORS + 1), 0.2), np.zeros(CALIBRATED), np.zeros(CALIBRATED))


def mixed(mixer: Mixer, total: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of a 1 for each choice, with the gate and the predictors' log-odds that made them."""
    gate, inputs = evidence(total, ones)
    return odds_of(mixer, gate, inputs), gate, inputs


def evidence(total: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inputs = np.ones((PREDICTORS + 1, total.shape[1]), np.float32)
    inputs[:-1] = np.log((ones + PRIOR) / (total - ones + PRIOR))
    much = [np.minimum(np.log(total[k] + 1) / math.log(4) + 0.5, most - 1).astype(np.int64) for k, most in zip((5, 4), GATES)]
    return much[0] * GATES[1] + much[1], inputs


def odds_of(mixer: Mixer, gate: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    odds = np.zeros(len(gate), np.float32)
    for weight, x in zip(mixer.weights.T.astype(np.float32), inputs):
        odds += weight[gate] * x
    return np.clip(odds, -16, 16)


def calibration_class(odds: np.ndarray) -> np.ndarray:
    return ((odds + 16) * (CALIBRATED / 32.001)).astype(np.int64)


class Tables:
    """How often training had each slot's choice and took a 1 there. Sent in compressed form, as most counts are small."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    def __reduce__(self):
        return unpacked_tables, (packed(self.counts), self.counts.shape)


def unpacked_tables(data: bytes, shape: tuple[int, int]) -> Tables:
    return Tables(unpacked(data, np.float32).reshape(shape))


def packed(numbers: np.ndarray) -> bytes:
    """Compresses the first bytes of all numbers, then the second ones and so on; the size comes first."""
    data = np.ascontiguousarray(numbers.ravel().view(np.uint8).reshape(-1, numbers.itemsize).T)
    return len(numbers.ravel()).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(data, asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], size * width), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).ravel().view(kind)


@dataclass
class Shared:
    """Contexts that go on in another block: their keys in order, and their counts in all blocks."""

    key: np.ndarray
    total: np.ndarray
    ones: np.ndarray


def summed(found: Choices, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, which of them each choice has, and how often they occur and take a 1."""
    met = pa.array(found.key).dictionary_encode()
    key, at, each = met.dictionary.to_numpy(), met.indices.to_numpy(), found.times(n)
    return key, at, np.stack([np.bincount(at, each, len(key)), np.bincount(at, each * found.way, len(key))])


def counted(found: Choices, n: np.ndarray, tables: np.ndarray, shared: Shared) -> np.ndarray:
    """How often training had each choice, and took a 1 there, by predictor."""
    key, at, own = summed(found, n)
    if len(shared.key):
        place = np.minimum(np.searchsorted(shared.key, key), len(shared.key) - 1)
        same = shared.key[place] == key
        own[:, same] = shared.total[place[same]], shared.ones[place[same]]
    known = np.empty((2, PREDICTORS, len(at)), np.float32)
    for k in (0, 1):
        np.take(tables[k], found.slots, out=known[k, :-1], mode="clip")
        known[k, -1] = own[k][at]
    return known


def learn(mixer: Mixer, squares: np.ndarray, found: Choices, n: np.ndarray, total: np.ndarray, ones: np.ndarray) -> None:
    """Predicts each occurrence as if training had lacked it, then updates the mixer, some choices at a time."""
    gates, all_inputs = evidence(np.maximum(total - 1, 0), np.clip(ones - found.way, 0, np.maximum(total - 1, 0)))
    each = found.times(n)
    for k in range(len(each) // CHOICES_AT_ONCE + 1):
        gate, inputs, times, way = (x[..., k * CHOICES_AT_ONCE:(k + 1) * CHOICES_AT_ONCE] for x in (gates, all_inputs, each, found.way))
        odds = odds_of(mixer, gate, inputs)
        error = times * (way - 1 / (1 + np.exp(-odds)))
        size = np.maximum(np.bincount(gate, times, len(mixer.weights)), 1)
        slope = np.stack([np.bincount(gate, error * x, len(size)) for x in inputs], axis=1) / size[:, None]
        squares += slope ** 2
        mixer.weights += RATE * slope / np.sqrt(squares + 1e-9)
        classes = calibration_class(odds)
        mixer.seen += np.bincount(classes, times, CALIBRATED)
        mixer.ones += np.bincount(classes, times * way, CALIBRATED)


def spelled(mixer: Mixer, found: Choices, total: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log10 of the probability of each pair's second word after the first."""
    odds = mixed(mixer, total, ones)[0].astype(float)
    middle = 1 / (1 + np.exp(-((np.arange(CALIBRATED) + 0.5) * 32 / CALIBRATED - 16)))
    refined = (mixer.ones + 50 * middle) / (mixer.seen + 50)
    p = (1 / (1 + np.exp(-odds)) * 3 + refined[calibration_class(odds)]) / 4
    return found.along(np.log10(np.where(found.way, p, 1 - p)))


def chunk_of_texts(texts: list[bytes], held_out: np.ndarray) -> dict[str, bytes | list[bytes]]:
    """Cuts texts into words. ``pairs`` are all different ones in order, first those of ``ANY`` and each word, with ``n``,
    their counts in training; ``words`` has how far the number of each other pair's word is from the one before, ``tokens`` the texts as numbers of such
    pairs, ``sizes`` how many tokens and bytes each text has, and ``marks`` some of the pairs at equal distances."""
    data = np.frombuffer(b"".join([b" ", *chain.from_iterable((text, b" \n ") for text in texts)]).lower(), np.uint8)
    white = WHITE[data]
    ends = np.cumsum([len(text) + 3 for text in texts]) - 1
    white[ends] = False
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    size = edges[1::2] - edges[::2]
    text_ends = np.searchsorted(edges[::2], ends) + 1
    met = binary(data[~white], size).dictionary_encode()
    spaced = pc.binary_join_element_wise(met.dictionary, b"", b" ")
    order = pc.array_sort_indices(spaced).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    word, spaced, own = rank[met.indices.to_numpy()], spaced.take(pa.array(order)), met.dictionary.take(pa.array(order))
    seen = pc.if_else(pc.less_equal(pc.binary_length(own), SHORT), own, pc.binary_slice(own, -1))
    seen = pc.if_else(pc.equal(own, END), pa.scalar(b"", pa.binary()), seen)
    before = pc.binary_join_element_wise(seen, b"", b" ").dictionary_encode()
    order = pc.array_sort_indices(before.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    after = rank[before.indices.to_numpy()]
    nothing = after[pc.index(own, pa.scalar(END, pa.binary())).as_py()]
    met = pa.array(np.append(nothing, after[word[:-1]]) * len(own) + word).dictionary_encode()
    codes = met.dictionary.to_numpy()
    sort = np.argsort(codes)
    rank = np.empty(len(codes), np.int32)
    rank[sort] = np.arange(len(codes), dtype=np.int32)
    tokens, codes = rank[met.indices.to_numpy()], codes[sort]
    firsts = before.dictionary.take(pa.array(order)).take(pa.array(codes // len(own)))
    pairs = pa.concat_arrays([pc.binary_join_element_wise(pa.scalar(ANY + b" ", pa.binary()), spaced, b""),
                              pc.binary_join_element_wise(firsts, spaced.take(pa.array(codes % len(own))), b"")])
    lengths = np.diff(text_ends, prepend=0)
    training = np.repeat(~held_out, lengths)
    n = np.concatenate([np.bincount(word[training], minlength=len(own)), np.bincount(tokens[training], minlength=len(codes))])
    sizes = np.stack([lengths, np.add.reduceat(size + 1, text_ends - lengths)])
    marks = pairs.take(pa.array(np.arange(MARKS) * len(pairs) // MARKS))
    return {"pairs": joined(pairs), "n": n.astype(np.int32).tobytes(), "words": packed(np.diff(codes % len(own), prepend=0).astype(np.int32)),
            "tokens": packed(tokens), "sizes": sizes.astype(np.int64).tobytes(), "marks": [mark[:100] for mark in marks.to_pylist()]}


def binary(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.BinaryArray:
    bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def joined(values: pa.BinaryArray) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[0].as_py()


def pairs_of(text: bytes) -> pa.BinaryArray:
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == SPACE)[1::2] + 1
    return binary(text, np.diff(ends, prepend=0))


def count_pairs(rows: DataFrame) -> DataFrame:
    """Chunks of texts with their words after the end of the one before; see ``chunk_of_texts``.

    The first word of a text follows nothing. Pairs of texts that are ``held_out`` are there too, with a count of 0.
    Columns other than ``text`` are kept in ``texts``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for chunk, batch in enumerate(common.large_batches(batches, "text", CHUNK_BYTES), first):
            others = batch.drop_columns("text").to_struct_array()
            found = chunk_of_texts([text.encode() for text in batch["text"].to_pylist()], np.array(batch["held_out"].to_pylist()))
            yield pa.record_batch({"chunk": pa.array([chunk]), "texts": pa.ListArray.from_arrays([0, len(others)], others)}
                                  | {k: pa.array([v], pa.list_(pa.binary()) if k == "marks" else pa.binary()) for k, v in found.items()})

    kept = rows.drop("text").schema.simpleString()
    return rows.mapInArrow(run, f"chunk long, texts array<{kept}>, pairs binary, n binary, words binary, tokens binary, sizes binary, marks array<binary>")


def blocks_of_pairs(chunks: DataFrame) -> DataFrame:
    """Different pairs of all chunks, in order, in blocks: their text, counts and the bytes used, and for each chunk with
    any of them how many and which. ``alone`` blocks have counts of words after any other. ``place`` orders blocks."""
    totals = chunks.select(F.explode("marks").alias("mark"), (F.octet_length("n") / 4 / MARKS).alias("n")).toArrow()
    order = pc.array_sort_indices(totals["mark"].combine_chunks()).to_numpy()
    reached = np.cumsum(totals["n"].to_numpy()[order])
    ranges = int(reached[-1] // PAIRS_PER_RANGE) + 1 if len(order) else 1
    at = np.searchsorted(reached, np.arange(1, ranges) * (reached[-1] / ranges)) if ranges > 1 else []
    bounds = sorted({totals["mark"][int(order[k])].as_py() for k in at})

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, text, n in zip(batch["chunk"].to_pylist(), batch["pairs"], batch["n"]):
                text, n = text.as_py(), np.frombuffer(n.as_py(), np.int32)
                pairs = pairs_of(text)
                ends = np.frombuffer(pairs.buffers()[1], np.int32)
                cuts = [0, *(bisect_left(range(len(pairs)), bound, key=lambda k: pairs[k].as_py()) for bound in bounds), len(pairs)]
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        yield pa.record_batch({"part": pa.array([part], pa.int32()), "chunk": pa.array([chunk]),
                                               "text": pa.array([text[ends[a]:ends[b]]], pa.binary()), "n": pa.array([n[a:b].tobytes()])})

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((part, *row) for batch in batches for part, *row in zip(*(batch[k].to_pylist() for k in ("part", "chunk", "text", "n"))))
        for part, some in groupby(rows, key=itemgetter(0)):
            _, chunk, texts, n = zip(*some)
            yield from merged_blocks(part, np.array(chunk), texts, n)

    def merged_blocks(part: int, chunk: np.ndarray, texts: tuple[bytes], n: tuple[bytes]) -> Iterator[pa.RecordBatch]:
        met = pairs_of(b"".join(texts)).dictionary_encode()
        order = pc.array_sort_indices(met.dictionary)
        pairs = met.dictionary.take(order)
        rank = np.empty(len(order), np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        at = rank[met.indices.to_numpy()]
        total = np.bincount(at, np.frombuffer(b"".join(n), np.int32), len(pairs)).astype(np.int64)
        ends, text = np.append(0, np.cumsum(pc.binary_length(pairs).to_numpy(), dtype=np.int64)), joined(pairs)
        alone = bisect_left(range(len(pairs)), ANY + b"!", key=lambda k: pairs[k].as_py())
        cuts = [0]
        while cuts[-1] < len(pairs):
            a = cuts[-1]
            b = max(a + 1, min(a + BLOCK_PAIRS, int(np.searchsorted(ends, ends[a] + BLOCK_BYTES)), len(pairs)))
            cuts.append(alone if a < alone < b else b)
        block = np.searchsorted(cuts, at, side="right") - 1
        owner = np.repeat(chunk, [len(some) // 4 for some in n])
        sort = np.argsort(block, kind="stable")
        bounds = np.searchsorted(block[sort], np.arange(len(cuts)))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            own = sort[bounds[k]:bounds[k + 1]]
            first = np.flatnonzero(np.diff(owner[own], prepend=-1))
            row = {"text": text[ends[a]:ends[b]], "n": total[a:b].tobytes(), "chunks": owner[own][first].tobytes(),
                   "sizes": np.diff(np.append(first, len(own))).tobytes(), "pairs": (at[own] - a).astype(np.uint16).tobytes()}
            used = np.bincount(np.frombuffer(row["text"], np.uint8), minlength=256)
            yield pa.record_batch({"place": pa.array([part << 32 | a]), "alone": pa.array([a < alone])}
                                  | {name: pa.array([v], pa.binary()) for name, v in row.items()} | {"used": pa.array([used.tolist()], pa.list_(pa.int64()))})

    pieces = chunks.select("chunk", "pairs", "n").mapInArrow(cut, "part int, chunk long, text binary, n binary")
    return pieces.repartition(ranges, "part").sortWithinPartitions("part", "chunk").mapInArrow(
        merge, "place long, alone boolean, text binary, n binary, chunks binary, sizes binary, pairs binary, used array<long>")


def block_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray]]:
    for batch in batches:
        for text, n in zip(batch["text"], batch["n"]):
            yield text.as_py(), np.frombuffer(n.as_py(), np.int64)


def shared_contexts(blocks: DataFrame, code: Code) -> Shared:
    """Sums up the contexts of each block's first and last pair; only those that several blocks have reach the driver."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, n in block_rows(batches):
            found = choices(text, code, TABLE_BITS[:0], merged=True)
            key, at, own = summed(found, n)
            outer = np.unique(at[(found.pair == 0) | (found.last == len(n) - 1)])
            yield pa.record_batch({"key": pa.array(key[outer].view(np.int64)), "total": pa.array(own[0][outer]), "ones": pa.array(own[1][outer])})

    sums = blocks.select("text", "n").mapInArrow(run, "key long, total double, ones double").groupBy("key")
    rows = sums.agg(F.sum("total").alias("total"), F.sum("ones").alias("ones"), F.count("*").alias("blocks")).where("blocks > 1").toArrow()
    key = rows["key"].to_numpy().view(U64)
    order = np.argsort(key)
    return Shared(key[order], rows["total"].to_numpy()[order], rows["ones"].to_numpy()[order])


def train(blocks: DataFrame) -> tuple[Code, Broadcast, Mixer]:
    """Byte code, counts and mixer from blocks of pairs."""
    slots = int((1 << TABLE_BITS).sum())

    def bytes_used(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = sum((np.array(row) for batch in batches for row in batch["used"].to_pylist()), np.zeros(256, np.int64))
        yield pa.record_batch({"used": pa.array([used.tolist()], pa.list_(pa.int64()))})

    used = [row.used for row in blocks.select("used").mapInArrow(bytes_used, "used array<long>").collect()]
    code = byte_tree(np.sum(used, axis=0) if used else np.zeros(256))
    shared = shared_contexts(blocks, code)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((2, slots), np.float32)
        for text, n in block_rows(batches):
            found = choices(text, code, merged=True)
            each = found.times(n).astype(np.float32)
            for row in found.slots:
                np.add.at(tables[0], row, each)
                np.add.at(tables[1], row[found.way], each[found.way])
        for part in range(slots // PART):
            counts = tables[:, part * PART:(part + 1) * PART]
            if counts.any():
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": pa.array([zlib.compress(counts.tobytes(), 1)])})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(2 * PART)
        for batch in batches:
            for now, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                if now != part:
                    if part is not None:
                        yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": pa.array([zlib.compress(total.astype(np.float32).tobytes(), 1)])})
                    part, total = now, np.zeros(2 * PART)
                total += np.frombuffer(zlib.decompress(counts.as_py()), np.float32)
        if part is not None:
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": pa.array([zlib.compress(total.astype(np.float32).tobytes(), 1)])})

    schema = "part int, counts binary"
    few = blocks.select("text", "n").coalesce(blocks.count() // BLOCKS_PER_TASK + 1)
    merged = few.mapInArrow(count, schema).repartition("part").sortWithinPartitions("part").mapInArrow(add, schema)
    tables = np.zeros((2, slots), np.float32)
    for part, counts in merged.collect():
        tables[:, part * PART:(part + 1) * PART] = np.frombuffer(zlib.decompress(counts), np.float32).reshape(2, -1)
    known = blocks.sparkSession.sparkContext.broadcast((Tables(tables), shared))

    def mix(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, size, (tables, shared) = Mixer.new(), 0, known.value
        squares = np.zeros_like(mixer.weights)
        for text, n in block_rows(batches):
            found = choices(text, code, merged=True)
            learn(mixer, squares, found, n, *counted(found, n, tables.counts, shared))
            size += int(n.sum())
        if size:
            yield pa.record_batch({k: pa.array([v], pa.list_(pa.float64())) for k, v in (
                ("weights", mixer.weights.ravel()), ("seen", mixer.seen), ("ones", mixer.ones), ("size", np.array([float(size)])))})

    parts = blocks.select("text", "n").mapInArrow(mix, "weights array<double>, seen array<double>, ones array<double>, size array<double>").collect()
    mixer = Mixer.new()
    if parts:
        mixer.weights = np.average([p.weights for p in parts], axis=0, weights=[p["size"][0] for p in parts]).reshape(mixer.weights.shape)
        mixer.seen, mixer.ones = np.sum([p.seen for p in parts], axis=0), np.sum([p.ones for p in parts], axis=0)
    return code, known, mixer


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Trains on nine tenths of the texts and scores all of them.

    A text is held out of training if the crc32 of its id, as text, is divisible by 10. Returns ``doc_id, held_out,
    n_tokens`` (words, with A-Z in lower case, and one end) ``, n_known`` (tokens that training has) ``, train_tokens,
    base_score`` (log10 probability by word frequencies alone) ``, score`` (by this model) and ``bits_per_byte``. A null
    or empty text is an end alone. Rows without an id are trained on; repeated rows count each. With nothing to train
    on, all choices are even. An empty table gives an empty result. Other columns are ignored.
    """
    common.text_session(docs.sparkSession)
    rows = common.texts(docs, id_col, text_col).withColumn("held_out", (common.crc_bucket(F.col("doc_id"), 10) == 0) & F.col("doc_id").isNotNull())
    chunks = session.saved(count_pairs(rows))
    blocks = session.saved(blocks_of_pairs(chunks))

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, n in block_rows(batches):
            yield pa.record_batch({"words": pa.array([int((n > 0).sum())]), "tokens": pa.array([int(n.sum())])})

    counts = blocks.where("alone").select("text", "n").mapInArrow(count_words, "words long, tokens long")
    distinct, tokens = counts.agg(*(F.coalesce(F.sum(k), F.lit(0)) for k in ("words", "tokens"))).first()
    code, known, mixer = train(blocks.where("NOT alone"))
    floor = math.log10(tokens + 0.1 * (distinct + 1))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, shared = known.value
        for batch in batches:
            for (text, n), place, alone, *wanted in zip(block_rows([batch]), *(batch[k].to_pylist() for k in ("place", "alone", "chunks", "sizes", "pairs"))):
                told = n
                if not alone:
                    found = choices(text, code, merged=True)
                    told = spelled(mixer, found, *counted(found, n, tables.counts, shared)).astype(np.float32)
                chunk, size, pair = (np.frombuffer(some, kind) for some, kind in zip(wanted, (np.int64, np.int64, np.uint16)))
                ends = np.cumsum(size)
                yield pa.record_batch({"chunk": pa.array(chunk), "place": pa.array([place] * len(chunk)), "alone": pa.array([alone] * len(chunk)),
                                       "told": pa.array([told[pair[a:b]].tobytes() for a, b in zip(ends - size, ends)], pa.binary())})

    sent = blocks.drop("used").mapInArrow(score, "chunk long, place long, alone boolean, told binary")
    texts = chunks.select("chunk", "texts", "words", "tokens", "sizes")
    met = sent.unionByName(texts, allowMissingColumns=True).repartition("chunk").sortWithinPartitions("chunk", F.col("place").asc_nulls_last())

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, scores = [], []
        for batch in batches:
            for k, (alone, told) in enumerate(zip(batch["alone"].to_pylist(), batch["told"].to_pylist())):
                if told is not None:
                    (counts if alone else scores).append(told)
                    continue
                count, score = np.frombuffer(b"".join(counts), np.int64), np.frombuffer(b"".join(scores), np.float32)
                word, pair = (unpacked(batch[name][k].as_py(), np.int32) for name in ("words", "tokens"))
                length, size = np.frombuffer(batch["sizes"][k].as_py(), np.int64).reshape(2, -1)
                first, count = np.cumsum(length) - length, count[np.cumsum(word)]
                score = np.add.reduceat(score[pair].astype(float), first)
                rows = batch["texts"][k].values
                yield pa.record_batch([
                    rows.field("doc_id"), rows.field("held_out"), pa.array(length), pa.array(np.add.reduceat((count > 0)[pair].astype(np.int64), first)),
                    pa.array(np.full(len(length), tokens)), pa.array(np.add.reduceat((np.log10(count + 0.1) - floor)[pair], first)),
                    pa.array(score), pa.array(-score / math.log10(2) / size)], names=names)
                counts, scores = [], []

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    return met.mapInArrow(total, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double, bits_per_byte double")
