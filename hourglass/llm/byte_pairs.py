"""Byte-level BPE by prefixes: exact encoding in linear time, with cheap appends and edits.

A BPE encoding of a text ends in a token that depends on the text alone, and what stands before that token is
the encoding of the shorter prefix. So it is enough to store one token for each prefix: the only token that
ends there and that no merge would have drawn into the last token of the prefix before it. Appending
continues the table; after an edit it is redone only until it agrees with the old one again.
"""

from __future__ import annotations

import base64
import hashlib
import math
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hourglass.llm import common

#: Splits a text into pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker remembers so many encodings of a kind; then it starts anew.
REMEMBERED = 300_000
#: Pieces that share so many first bytes share the part of the table that belongs to them.
STEM = 8


class Vocabulary:
    """Tokens by rank; the rank is the token's id and the order in which merges are made."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        lengths = defaultdict(set)
        for token in ranks:
            lengths[token[-3:]].add(len(token))
        #: Lengths of the tokens of three bytes or more that end in given three bytes, longest first.
        #: Two bytes come last: such tokens are too many to tell apart by their ends.
        self.lengths = {end: (*sorted(found, reverse=True), 2) for end, found in lengths.items() if len(end) == 3}
        self.halves = cache(self._halves)
        self.stay_apart = cache(self._stay_apart)

    @classmethod
    def read(cls, lines: Iterable[bytes]) -> Vocabulary:
        """From lines of a base-64 token and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None if it is a single byte or merges never reach it."""
        text = self.tokens[token]
        parts = [text[k:k + 1] for k in range(len(text))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, token), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= token:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` side by side are what BPE makes of their bytes.

        Looks back through the merges that made them, latest first. While two parts touched at the boundary,
        a merge of them must not have come before the next merge on either side; of equal ranks, the one
        further left comes first.
        """
        if self.halves(right) is None and len(self.tokens[right]) > 1:
            return False
        until = math.inf
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], math.inf) < until:
                return False
            parts = self.halves(left), self.halves(right)
            if parts == (None, None):
                return True
            if parts[1] is None or parts[0] is not None and left > right:
                until, left = left, parts[0][1]
            else:
                until, right = right + 1, parts[1][0]


class Prefixes:
    """The last token of every prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        if data:
            self.append(data)

    def _extend(self, stop: int) -> None:
        """Fills the table up to the prefix of ``stop`` bytes."""
        data, last, v = self.data, self.last, self.vocabulary
        rank, lengths, apart, two = v.ranks.get, v.lengths.get, v.stay_apart, (2,)
        for end in range(len(last), stop + 1):
            for size in lengths(data[end - 3:end], two) if end > 2 else two:
                if size < end:
                    token = rank(data[end - size:end])
                    if token is not None and apart(last[end - size], token):
                        break
                elif size == end:
                    token = rank(data[:end])
                    if token is not None and v.halves(token):
                        break
            else:
                token = rank(data[end - 1:end])
            last.append(token)

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Puts ``data`` in place of bytes ``start`` to ``stop``; returns how many prefixes were redone."""
        old, shift = self.last, start + len(data) - stop
        self.data = self.data[:start] + data + self.data[stop:]
        self.last, agreed = old[:start + 1], 0
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end)
            agreed = agreed + 1 if end > start + len(data) and self.last[end] == old[end - shift] else 0
            if agreed >= self.vocabulary.longest:
                self.last += old[end + 1 - shift:]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]


class Remembered(dict):
    """Results of ``make`` by key, filled as keys are asked for."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        self[key] = made = self.make(key)
        return made


class Encoder:
    """Encodes texts to packed 32-bit ids, remembering stretches between spaces and the starts of pieces.

    No piece of a split runs from a character into a following space, so a text may be cut before each space
    that follows anything but white space.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT).findall
        self.wide_space = regex.compile(r"\s ").search
        self.stems = Remembered(lambda stem: Prefixes(vocabulary, stem).last)
        self.pieces = Remembered(self._piece)
        self.spaced = Remembered(self._stretch)

    def _stretch(self, stretch: str) -> bytes:
        """The ids of what follows a space; letters alone are one piece with it."""
        if stretch.isalpha():
            return self._piece(" " + stretch)
        return b"".join(map(self.pieces.__getitem__, self.split(" " + stretch)))

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        if whole is not None:
            return whole.to_bytes(4, "little")
        prefixes = Prefixes(self.vocabulary)
        prefixes.data, prefixes.last = data[:STEM], [*self.stems[data[:STEM]]]
        prefixes.append(data[STEM:])
        ids = prefixes.tokens()
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        for known in (self.stems, self.pieces, self.spaced):
            if len(known) > REMEMBERED:
                known.clear()
        if self.wide_space(text):
            return b"".join(map(self.pieces.__getitem__, self.split(text)))
        first, *others = text.split(" ")
        return b"".join([*map(self.pieces.__getitem__, self.split(first)), *map(self.spaced.__getitem__, others)])

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and vocabulary file."""
    with open(path, "rb") as lines:
        return Encoder(Vocabulary.read(lines))


def encode_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text: ``doc_id, ids`` (packed little-endian 32-bit ids) ``, decoded`` (the ids' bytes).

    ``ranks_file`` must be readable on every worker. Special tokens' strings are ordinary text. A null or empty
    text has no ids; repeated rows are encoded alike; an empty table gives an empty result. Other columns of
    ``docs`` are ignored.
    """
    return _encoded(docs, ranks_file, id_col, text_col, "doc_id long, ids binary, decoded binary", lambda ids, out: (ids, out))


def token_digests(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text, for checks that tokens are reproduced."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _encoded(docs, ranks_file, id_col, text_col, schema, lambda ids, out: (
        len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(out).hexdigest()))


def _encoded(docs, ranks_file, id_col, text_col, schema, row) -> DataFrame:
    common.text_session(docs.sparkSession)
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks_file)
        for batch in batches:
            rows = [row(ids, coder.decode(ids)) for ids in map(coder.encode, batch["text"].to_pylist())]
            if rows:
                yield pa.record_batch([batch["doc_id"], *map(pa.array, zip(*rows))], names=names)

    return common.texts(docs, id_col, text_col).mapInArrow(run, schema)
