"""Byte-level BPE through a lexicon of frequent words, kept as a minimal acyclic transducer.

The words that a corpus repeats most are encoded once and compiled into an automaton whose transitions spell
the words and put out their token ids. Words share their beginnings, and states from which the same endings
lead to the same ids are one state, so endings are shared too. Ids are put out as early as the words that share
a beginning allow. The automaton is a few sorted arrays in one file, which every worker process of an executor
maps into memory. All words of a batch walk through it together, a byte at a time; words that aren't in it are
encoded by merging.
"""

from __future__ import annotations

import heapq
import json
import os
import uuid
from collections.abc import Collection, Iterable, Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass import session
from hourglass.llm import common

#: The pieces that merges never cross.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The lexicon's size; it bounds what the driver compiles and has no effect on the result.
LEXICON_WORDS = 1 << 17
#: Longer words are rarely repeated and always merged.
LONGEST_WORD = 64
#: A worker keeps the ids of so many words between batches; then it starts anew.
RECENT_WORDS = 400_000
#: A task holds so many counts, some of them of the same words, before it adds them up and hands them on.
COUNTED_WORDS = 1_000_000
#: Ends every word in the automaton; this byte doesn't occur in UTF-8.
END = 0xFF
#: The rank of pairs that aren't merged.
NEVER = np.iinfo(np.int32).max


class Merges:
    """The vocabulary of a tokenizer file: tokens, merges in order, and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        spelled = {character: byte for byte, character in byte_characters().items()}
        self.ids = {bytes(map(spelled.__getitem__, token)): k for token, k in described["model"]["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        spellings = {k: token for token, k in self.ids.items()} | {k: text.encode() for text, k in self.special.items()}
        self.tokens = np.empty(max(spellings) + 1, object)
        self.tokens[list(spellings)] = list(spellings.values())
        self.bytes = [self.ids.get(bytes([byte])) for byte in range(256)]
        self.pairs = {}
        for rank, pair in enumerate(described["model"]["merges"]):
            left, right = (bytes(map(spelled.__getitem__, part)) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.pairs[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        self.pieces = regex.compile(PIECES).findall
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

        order = sorted(self.pairs.items(), key=lambda item: item[0])
        self.pair_keys = np.array([left << 32 | right for (left, right), _ in order], np.int64)
        self.pair_ranks = np.array([rank for _, (rank, _) in order], np.int32)
        self.merged = np.array([made for _, made in sorted(self.pairs.values())], np.int32)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of every piece: short ones are merged together, long ones one by one."""
        found: dict[bytes, bytes] = {}
        for longest in (8, 16, 32):
            group = [piece for piece in pieces if longest // 2 * (longest > 8) < len(piece) <= longest]
            found.update(zip(group, self.merge_together(group, longest)))
        found |= {piece: np.array(self.merge_long(piece), "<u4").tobytes() for piece in pieces if len(piece) > 32}
        return [found[piece] for piece in pieces]

    def merge_together(self, pieces: list[bytes], longest: int) -> list[bytes]:
        """One merge in every piece at a time: of the pair with the lowest rank, the leftmost of equals."""
        size = np.array([len(piece) for piece in pieces], np.int64)
        inside = np.arange(longest + 1) < size[:, None]
        ids = np.full(inside.shape, -1, np.int32)
        ids[inside] = np.array(self.bytes, np.int32)[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        result, row = ids.copy(), np.arange(len(pieces))
        columns = np.arange(longest)
        while len(row):
            at = ranks.argmin(1)
            each = np.arange(len(row))
            rank = ranks[each, at]
            done = rank == NEVER
            result[row[done]] = ids[done]
            row, ids, ranks, at, rank = (x[~done] for x in (row, ids, ranks, at, rank))
            each = each[:len(row)]
            ids[each, at] = self.merged[rank]
            ids[:, :-1] = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ids[:, -1] = -1
            ranks[:, :-1] = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            ranks[:, -1] = NEVER
            ranks[each, at] = self._ranks(ids[each, at], ids[each, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[each, left] = np.where(at > 0, self._ranks(ids[each, left], ids[each, at]), ranks[each, left])
        counts = (result >= 0).sum(1)
        packed, ends = result[result >= 0].astype("<u4").tobytes(), 4 * np.cumsum(counts)
        return [packed[a:b] for a, b in zip((ends - 4 * counts).tolist(), ends.tolist())]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; NEVER for those that no merge joins."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def merge_long(self, piece: bytes) -> list[int]:
        """Joins the pair of neighbours with the lowest rank, the leftmost of equals, until none can be joined."""
        ids: list[int | None] = [self.bytes[byte] for byte in piece]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        waiting = [(self.pairs[pair][0], k, *pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in self.pairs]
        heapq.heapify(waiting)
        while waiting:
            _, left, *pair = heapq.heappop(waiting)
            right = after[left]
            if right == len(ids) or ids[left] != pair[0] or ids[right] != pair[1]:
                continue
            ids[left], ids[right] = self.pairs[tuple(pair)][1], None
            after[left] = after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            for start, end in ((before[left], left), (left, after[left])):
                if start >= 0 and end < len(ids) and (found := self.pairs.get((ids[start], ids[end]))):
                    heapq.heappush(waiting, (found[0], start, ids[start], ids[end]))
        return [k for k in ids if k is not None]


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a tokenizer file: itself, or the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(0x100 + k) for k, byte in enumerate(others)}


def cut_words(texts: pa.StringArray, whole: Iterable[int] = ()) -> tuple[pa.StringArray, np.ndarray]:
    """Cuts texts before every space that follows anything but white space; no piece runs across such a cut.

    Texts numbered in ``whole`` are not cut. Also returns how many words there are up to the end of each text;
    empty texts have none.
    """
    if not len(texts):
        return texts, np.zeros(0, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    begins = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == ord(" "))
    before = data[spaces - 1]
    begins[spaces[~np.isin(before, WHITE[1])]] = True
    # White space of two or three bytes; its first byte can't stand anywhere else in a character.
    wide = spaces[before >= 0x80]
    last = data[wide - 3].astype(np.int32) << 16 | data[wide - 2].astype(np.int32) << 8 | data[wide - 1]
    begins[wide[np.isin(last, WHITE[3]) | np.isin(last & 0xFFFF, WHITE[2])]] = False
    for k in whole:
        begins[bounds[k]:bounds[k + 1]] = False
    begins[bounds] = True
    starts = np.flatnonzero(begins)
    cut = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
    return cut, np.searchsorted(starts, bounds[1:])


def white_space() -> dict[int, list[int]]:
    """All white space in UTF-8, read as numbers, by its length in bytes."""
    spelled = [character.encode() for character in regex.findall(r"\s", "".join(map(chr, range(0xD800))))]
    return {size: [int.from_bytes(x) for x in spelled if len(x) == size] for size in (1, 2, 3)}


WHITE = white_space()


class Transducer:
    """The arrays of an automaton.

    ``keys`` holds ``state * 256 + byte`` of every transition, in order; ``targets`` and ``outputs`` its next
    state and the number of the ids it puts out; ``starts`` and ``ids`` hold these ids.
    """

    FIELDS = ("keys", "targets", "outputs", "starts", "ids")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def compile(cls, lexicon: dict[bytes, list[int]]) -> Transducer:
        """From words and their ids.

        The words' tree is cut into levels by depth. Every node is a range of the sorted words, and the ids that
        all of them share are known as soon as it is reached. From the deepest level up, nodes with the same
        transitions then become one state.
        """
        spelled = sorted(lexicon, key=lambda word: word + bytes([END]))
        ids = [lexicon[word] for word in spelled]
        size = np.array([len(word) + 1 for word in spelled], np.int64)
        text = np.frombuffer(b"".join(word + bytes([END]) for word in spelled), np.uint8)
        begin = np.cumsum(size) - size
        shared = np.array([len(os.path.commonprefix(pair)) for pair in zip(ids, ids[1:])] + [0], np.int64)
        n_ids = np.array([len(found) for found in ids], np.int64)
        outputs: dict[tuple[int, ...], int] = {(): 0}
        # A level: for each node its first word, the word after its last, its parent's number and its ids so far.
        first, last = np.array([0]), np.array([len(spelled)])
        done = np.zeros(1, np.int64)
        levels = []
        depth = 0
        while len(first):
            inside = np.repeat(np.arange(len(first)), last - first)
            word = np.arange(len(inside)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[inside]
            alive = size[word] > depth
            inside, word = inside[alive], word[alive]
            if not len(word):
                break
            byte = text[begin[word] + depth].astype(np.int64)
            new = np.r_[True, (inside[1:] != inside[:-1]) | (byte[1:] != byte[:-1])]
            at = np.flatnonzero(new)
            start, end = word[at], word[np.r_[at[1:], len(word)] - 1] + 1
            alone = end - start == 1
            common_ids = np.minimum.reduceat(np.r_[shared, 0], np.c_[start, np.maximum(end - 1, start + 1)].ravel())[::2]
            common_ids = np.where(alone, n_ids[start], np.minimum(common_ids, n_ids[start]))
            put_out = [outputs.setdefault(tuple(ids[w][a:b]), len(outputs))
                       for w, a, b in zip(start.tolist(), done[inside[at]].tolist(), common_ids.tolist())]
            levels.append((inside[at], byte[at], np.array(put_out, np.int64), len(first)))
            first, last, done = start, end, common_ids
            depth += 1
        return cls._joined(levels, outputs)

    @classmethod
    def _joined(cls, levels, outputs) -> Transducer:
        states: dict[bytes, int] = {b"": 0}
        below = np.zeros(len(levels[-1][0]) if levels else 1, np.int64)
        for parent, byte, output, n_nodes in reversed(levels):
            edges = np.c_[byte, output, below]
            cuts = np.searchsorted(parent, np.arange(n_nodes + 1)).tolist()
            below = np.array([states.setdefault(edges[a:b].tobytes(), len(states)) for a, b in zip(cuts, cuts[1:])], np.int64)
        edges = [np.frombuffer(made, np.int64).reshape(-1, 3) for made in states]
        state = np.repeat(np.arange(len(edges)), [len(x) for x in edges])
        byte, output, target = np.concatenate(edges).T
        lengths = [len(found) for found in outputs]
        return cls(keys=state * 256 + byte, targets=target.astype(np.int32), outputs=output.astype(np.int32),
                   starts=np.r_[0, np.cumsum(lengths)], ids=np.array([*chain.from_iterable(outputs)], "<u4"))

    @property
    def start(self) -> int:
        """The state before the first byte: it was made last."""
        return int(self.keys[-1] >> 8) if len(self.keys) else 0

    def save(self, file) -> None:
        """One array of bytes: the length of each field, then the fields, each at a multiple of eight bytes."""
        parts = [np.ascontiguousarray(getattr(self, name)).tobytes() for name in self.FIELDS]
        file.write(np.array([len(part) for part in parts], np.int64).tobytes())
        for part in parts:
            file.write(part + bytes(-len(part) % 8))

    @classmethod
    def open(cls, path: str) -> Transducer:
        data = np.memmap(path, np.uint8, "r")
        arrays, at = {}, 8 * len(cls.FIELDS)
        for name, size in zip(cls.FIELDS, data[:at].view(np.int64).tolist()):
            arrays[name] = data[at:at + size].view({"keys": np.int64, "starts": np.int64, "ids": "<u4"}.get(name, np.int32))
            at += size + -size % 8
        return cls(**arrays)

    def look_up(self, spelled: list[bytes]) -> list[bytes | None]:
        """Packed 32-bit ids of every word; None for those that aren't in the lexicon."""
        if not spelled or not len(self.keys):
            return [None] * len(spelled)
        size = np.array([len(word) + 1 for word in spelled], np.int64)
        text = np.frombuffer(b"".join(word + bytes([END]) for word in spelled), np.uint8)
        at = np.cumsum(size) - size
        word, state = np.arange(len(spelled)), np.full(len(spelled), self.start)
        found = np.zeros(len(spelled), bool)
        made = []
        while len(word):
            byte = text[at[word]]
            key = state * 256 + byte
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            word, edge = word[known], edge[known]
            output = self.outputs[edge]
            made.append((word[output > 0], output[output > 0]))
            over = byte[known] == END
            found[word[over]] = True
            word, state = word[~over], self.targets[edge[~over]].astype(np.int64)
            at[word] += 1
        owner, output = (np.concatenate(x) for x in zip(*made))
        order = np.argsort(owner, kind="stable")
        owner, output = owner[order], output[order]
        first, length = self.starts[output], self.starts[output + 1] - self.starts[output]
        flat = np.arange(length.sum()) + np.repeat(first - (np.cumsum(length) - length), length)
        packed = self.ids[flat].tobytes()
        ends = 4 * np.cumsum(np.bincount(owner, length, len(spelled)).astype(np.int64))
        starts = np.r_[0, ends[:-1]]
        return [packed[a:b] if ok else None for a, b, ok in zip(starts.tolist(), ends.tolist(), found.tolist())]


class Encoder:
    """Encodes batches of texts with a vocabulary and a lexicon."""

    def __init__(self, merges: Merges, lexicon: Transducer):
        self.merges, self.lexicon = merges, lexicon
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of every text. A special token's string becomes that token."""
        if not texts:
            return []
        parts = [self._parts(text) for text in texts]
        flat = list(chain.from_iterable(parts))
        whole = [k for k, part in enumerate(flat) if part in self.merges.special] if len(flat) > len(texts) else ()
        cut, counts = cut_words(pa.array(flat, pa.string()), whole)
        met = cut.dictionary_encode()
        spelled = met.dictionary.to_numpy(False).tolist()
        if len(self.known) > RECENT_WORDS:
            self.known.clear()
        known, special = self.known, self.merges.special
        new = self._looked_up([word for word in spelled if word not in known])
        # A word of letters alone is one piece.
        unseen = {word: [word] if word.replace(" ", "", 1).isalpha() else self.merges.pieces(word)
                  for word, ids in new.items() if ids is None and word not in special}
        distinct = set(chain.from_iterable(unseen.values()))
        pieces = dict.fromkeys(distinct & unseen.keys()) | self._looked_up(distinct - unseen.keys())
        rare = [piece for piece, ids in pieces.items() if ids is None]
        pieces.update(zip(rare, self.merges.merge([piece.encode() for piece in rare])))
        known |= new
        known.update((word, b"".join(map(pieces.__getitem__, parts))) for word, parts in unseen.items())
        known.update((word, np.array([k], "<u4").tobytes()) for word, k in special.items())
        ids, places = common.strung([known[word] for word in spelled], met.indices.to_numpy())
        ends = np.r_[0, places][counts[np.cumsum([len(some) for some in parts]) - 1]].tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def _looked_up(self, distinct: Collection[str]) -> dict[str, bytes | None]:
        return dict(zip(distinct, self.lexicon.look_up([word.encode() for word in distinct])))

    def _parts(self, text: str) -> list[str]:
        """The text, parted at special tokens."""
        parts, at = [], 0
        for match in self.merges.specials.finditer(text):
            parts += [text[at:match.start()], match.group()]
            at = match.end()
        return [*parts, text[at:]]

    def decode(self, packed: bytes) -> str:
        return b"".join(self.merges.tokens[np.frombuffer(packed, "<u4")].tolist()).decode("utf-8", "replace")


@cache
def merges(path: str) -> Merges:
    return Merges(path)


@cache
def encoder(tokenizer_file: str, lexicon_file: str) -> Encoder:
    """One encoder for each worker process; its lexicon's memory belongs to all of them."""
    return Encoder(merges(tokenizer_file), Transducer.open(SparkFiles.get(lexicon_file)))


def frequent_words(texts: DataFrame, count: int = LEXICON_WORDS) -> list[str]:
    """At most ``count`` of the words that occur most in all texts, counted in whole.

    Words are ranked by the order of magnitude of their counts, in steps of a tenth; a step is taken whole or
    not at all, so that no task or driver has to sort more words than it returns.
    """
    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                met = cut_words(batch["text"])[0].value_counts()
                held.append(pa.table([met.field("values"), met.field("counts")], ["word", "n"]))
            if held and (batch is None or sum(map(len, held)) > COUNTED_WORDS):
                total = pa.concat_tables(held).group_by("word").aggregate([("n", "sum")])
                yield from total.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches(100_000)
                held.clear()

    counts = texts.select("text").mapInArrow(tally, "word string, n long").where(F.octet_length("word") <= LONGEST_WORD)
    step = F.floor(F.log(1.1, "n"))
    repeated = session.cut(counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").select("word", step.alias("step")))
    steps = repeated.groupBy("step").count().orderBy(F.desc("step")).collect()
    fitting = [row.step for row, total in zip(steps, accumulate(row["count"] for row in steps)) if total <= count]
    return [row.word for row in repeated.where(F.col("step") >= fitting[-1]).collect()] if fitting else []


def share_lexicon(texts: DataFrame, tokenizer_file: str) -> str:
    """Compiles the frequent words of ``texts`` and hands the file to every executor; returns its name there."""
    known = merges(tokenizer_file)
    spelled = [word for word in frequent_words(texts) if word not in known.special]
    packed = Encoder(known, Transducer.compile({})).encode(spelled)
    lexicon = {word.encode(): np.frombuffer(ids, "<u4").tolist() for word, ids in zip(spelled, packed)}
    spark = texts.sparkSession
    name = f"lexicon-{uuid.uuid4().hex}"
    files, folder = pa.fs.FileSystem.from_uri(session.output_root(spark))
    files.create_dir(folder, recursive=True)
    with files.open_output_stream(os.path.join(folder, name)) as file:
        Transducer.compile(lexicon).save(file)
    spark.sparkContext.addFile(os.path.join(session.output_root(spark), name))
    return name


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: every text's token ids, and the text that they decode to.

    ``tokenizer_file`` describes a byte-level BPE without normalisation and must be readable on every worker.
    Strings of special tokens become these tokens. A null or empty text has no ids; repeated rows are encoded
    alike; an empty table gives an empty result. A text is held in memory whole, a very long word is merged in
    time that grows little faster than its length. Other columns are ignored.
    """
    texts = common.texts(docs, id_col, text_col)
    common.text_session(docs.sparkSession)
    lexicon = share_lexicon(texts, tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_file, lexicon)
        for batch in batches:
            packed = coder.encode(batch["text"].to_pylist())
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int32) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.record_batch([batch["doc_id"], ids, pa.array(map(coder.decode, packed), pa.string())],
                                  names=["doc_id", "ids", "decoded"])

    return texts.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
