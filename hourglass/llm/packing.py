"""Packs documents, in order, into training sequences of a fixed length with little padding.

The documents' tokens form one stream. Where to cut it into windows is found by dynamic programming: a window
may end after a document, after a sentence at a small price, or inside a sentence that is too long for one
window. The best start for each end is the smallest value in a sliding window, kept in a monotone queue.
"""

from __future__ import annotations

import os
import string
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm import common

#: Tokens of padding that a cut costs: between documents, between sentences, inside a sentence.
AFTER_DOCUMENT, AFTER_SENTENCE, INSIDE = 0, 8, 64
#: Cuts are offered every so many tokens inside a sentence longer than that.
STRIDE = 256
#: Tokens that are cut up together; the last window is carried on to the next.
TOKENS_AT_ONCE = 1 << 19
#: Bytes of text that are encoded together; rare words are looked up once in them.
TEXT_AT_ONCE = 8 << 20
#: Encodings that a worker remembers, and words that it encodes together.
REMEMBERED, WORDS_AT_ONCE = 300_000, 100
#: Marks after a word, which the tokenizer always parts from it; an apostrophe may belong to the word.
MARKS = string.punctuation.replace("'", "")
#: Bytes after which a space ends a sentence; a line break always does.
CLOSING = np.isin(np.arange(256), list(b".!?"))


class WordEncoder:
    """Encodes texts stretch by stretch between spaces, which the tokenizer never looks across.

    The first words met, which include the frequent ones, are remembered; rarer ones only while they are needed.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {"": b""}
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_word[[k for token, k in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[list[bytes]]:
        """Each text as packed 32-bit ids, one string for each sentence."""
        if not texts:
            return []
        spelled = [text.encode() for text in texts]
        data = np.frombuffer(b" ".join([*spelled, b""]), np.uint8)
        space = (data == ord(" ")) | (data == ord("\n"))
        ends = np.flatnonzero(space)
        starts = np.r_[0, ends - np.arange(len(ends))].astype(np.int32)
        words = pa.StringArray.from_buffers(len(ends), pa.py_buffer(starts), pa.py_buffer(data[~space])).dictionary_encode()
        ids, places = common.strung(self.look_up(words.dictionary.to_numpy(False).tolist()), words.indices.to_numpy())

        closes = (data[ends] == ord("\n")) | CLOSING[data[ends - 1]]
        text_ends = np.searchsorted(ends, np.cumsum([len(text) + 1 for text in spelled]) - 1)
        closes[text_ends] = True
        cuts = places[closes].tolist()
        sentences = [ids[start:end] for start, end in zip([0, *cuts], cuts)]
        counts = np.cumsum(closes)[text_ends].tolist()
        return [sentences[start:end] for start, end in zip([0, *counts], counts)]

    def look_up(self, words: list[str]) -> list[bytes]:
        """Packed ids of different words."""
        known = self.known
        self.learn([word for word in words if word not in known])
        made = [known[word] for word in words]
        for _ in range(len(known) - REMEMBERED):
            known.popitem()
        return made

    def learn(self, words: list[str]) -> None:
        """Encodes new words; those that differ only in case or in marks after them are encoded once.

        The tokenizer lower-cases texts. Only words of Latin-1 letters are lower-cased here, as other letters may
        compose differently afterwards; such words are also sure to end with one token that ends a word.
        """
        known = self.known
        stems = [word.rstrip(MARKS) for word in words]
        plain = [stem.isalpha() and (stem.isascii() or max(stem) < "\u0100") for stem in stems]
        others = list(compress(words, map(not_, plain)))
        words, stems = list(compress(words, plain)), list(compress(stems, plain))
        marks = [word[len(stem):] for word, stem in zip(words, stems)]
        stems = list(map(str.lower, stems))
        others += set(marks) - known.keys()
        new = list(set(stems) - known.keys())
        joined = [" ".join(new[start:start + WORDS_AT_ONCE]) for start in range(0, len(new), WORDS_AT_ONCE)]
        made = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(some.ids for some in made), "<u4")
        ends, ids = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.tobytes()
        known.update(zip(new, [ids[start:end] for start, end in zip([0, *ends], ends)]))
        for word, made in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = np.array(made.ids, "<u4").tobytes()
        known.update(zip(words, [known[stem] + known[after] for stem, after in zip(stems, marks)]))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder, kept from one task to the next; Spark already keeps all cores busy."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordEncoder(Tokenizer.from_file(tokenizer_file))


def cuts(ends: list[int], prices: list[int], length: int) -> list[int]:
    """The cheapest choice of ``ends`` so that windows between them hold at most ``length`` tokens.

    ``ends`` are rising places in the stream, the last of them its end; no two neighbours may be more than
    ``length`` apart. A window costs its padding and the price of its end.
    """
    cost, before = [0], [-1]
    places = [0, *ends]
    queue = deque([(0, 0)])
    for k, price in enumerate(prices, 1):
        place = places[k]
        while places[queue[0][1]] < place - length:
            queue.popleft()
        best, start = queue[0]
        best += length - place + price
        before.append(start)
        cost.append(best)
        best += place
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, k))
    found, k = [], len(ends)
    while k:
        found.append(places[k])
        k = before[k]
    return found[::-1]


def pack(docs: Iterable[tuple[int | None, list[bytes]]], length: int) -> Iterator[tuple]:
    """Pieces of sequences: ``doc_id, start, ids, doc_tokens, sequence, offset`` from documents' packed sentences."""
    held, size, sequence = [], 0, 0
    step = min(STRIDE, length)

    def flush(last: bool) -> Iterator[tuple]:
        nonlocal held, size, sequence
        ends, prices, at = [], [], 0
        for _, _, _, spans in held:
            for tokens in spans:
                inside = range(at + step, at + tokens, step) if tokens > step else ()
                ends.extend(inside)
                prices.extend([INSIDE] * len(inside))
                at += tokens
                ends.append(at)
                prices.append(AFTER_SENTENCE)
            prices[-1] = AFTER_DOCUMENT
        found = cuts(ends, prices, length) if ends else []
        if not last:
            found = found[:-1]
        rest, begin, k = held, 0, 0
        for end in found:
            offset = 0
            while begin < end:
                doc_id, start, ids, spans = rest[k]
                take = min(end - begin, len(ids) // 4 - start)
                yield doc_id, start, ids[4 * start:4 * (start + take)], len(ids) // 4, sequence, offset
                begin, offset = begin + take, offset + take
                if start + take == len(ids) // 4:
                    k += 1
                else:
                    left, gone = [], take
                    for tokens in spans:
                        left += [tokens - gone] if tokens > gone else []
                        gone = max(0, gone - tokens)
                    rest[k] = doc_id, start + take, ids, left
            sequence += 1
        held, size = rest[k:], size - begin

    for doc_id, sentences in docs:
        ids = b"".join(sentences)
        held.append((doc_id, 0, ids, [len(x) // 4 for x in sentences if x]))
        size += len(ids) // 4
        if size >= TOKENS_AT_ONCE:
            yield from flush(False)
    yield from flush(True)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Packs all texts, in order of id, into sequences of at most ``length`` tokens.

    Returns a row for each piece of a document: ``doc_id, start`` (the document's tokens before it) ``, ids``
    (packed little-endian 32-bit) ``, length, doc_tokens, sequence_id, offset``. Each text is followed by
    ``end_id``, so a null or empty text still has one token. Tokens keep their order, also within a sequence;
    documents without an id come first, and repeated rows are packed each. Sequences don't run across
    partitions. An empty table gives an empty result. ``tokenizer_file`` must be readable on every worker.
    """
    common.text_session(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = word_encoder(tokenizer_file), TaskContext.get().partitionId() << 32

        def encoded() -> Iterator[tuple[int | None, list[bytes]]]:
            for batch in common.large_batches(batches, "text", TEXT_AT_ONCE):
                for doc_id, sentences in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                    sentences[-1] += end
                    yield doc_id, sentences

        rows = []
        for doc_id, start, ids, tokens, sequence, offset in pack(encoded(), length):
            rows.append((doc_id, start, ids, tokens, first + sequence, offset))
            if len(rows) == 500:
                yield made(rows)
                rows = []
        if rows:
            yield made(rows)

    def made(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    ordered = common.texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    packed = ordered.mapInArrow(run, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumn("length", (F.octet_length("ids") / 4).cast("long"))
