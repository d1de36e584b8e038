import os
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hourglass.llm import common, packing

from .rows import ODD, prose, table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_once_and_sequences_gapless(spark):
    texts = ODD + [prose(k, 37 * k).replace(" w1", ". W1") for k in range(40)] + [prose(99, 9000)]
    pieces = packing.pack_documents(table(spark, texts), TOKENIZER, length=512).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for k, text in enumerate(texts, 1):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = pieces[pieces.doc_id == k]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == expected and set(own.doc_tokens) == {len(expected)}
        assert (own.length.cumsum() - own.length == own.start).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    lengths = ordered.groupby("sequence_id").length
    assert (lengths.cumsum() - ordered.length == ordered.offset).all() and lengths.sum().max() <= 512
    assert ordered.doc_id.is_monotonic_increasing
    assert 1 - lengths.sum().sum() / (512 * ordered.sequence_id.nunique()) < 0.15


def test_cuts_are_the_cheapest():
    """Compared with all choices of cuts in small streams."""
    random = np.random.default_rng(5)
    for _ in range(60):
        ends = np.cumsum(random.integers(1, 6, 9)).tolist()
        prices = random.choice([0, 2, 7], 9).tolist()

        def cost(chosen):
            places = [0, *chosen]
            if any(b - a > 8 for a, b in zip(places, places[1:])):
                return float("inf")
            return sum(8 - (b - a) + prices[ends.index(b)] for a, b in zip(places, places[1:]))

        least = min(cost([*some, ends[-1]]) for n in range(9) for some in combinations(ends[:-1], n))
        assert cost(packing.cuts(ends, prices, 8)) == least


def test_carried_windows_missing_ids_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_AT_ONCE", 100)
    documents = [(k, [bytes(4 * n)]) for k, n in enumerate([30, 1, 250, 64, 7, 90, 90, 3])]
    pieces = list(packing.pack(documents, 64))
    assert sum(len(x[2]) // 4 for x in pieces) == 535 and [x[0] for x in pieces] == sorted(x[0] for x in pieces)
    assert packing.pack_documents(table(spark, [(None, "a"), (None, None), (1, "a")]), TOKENIZER).count() == 3
    assert packing.pack_documents(table(spark, []), TOKENIZER).count() == 0


def test_words_are_encoded_as_in_whole_texts():
    texts = ["It's IT'S, 'tis. Zürich, ZÜRICH! ΑΣ. J̌. İx, 12,5% a_b.. ²3 ﬁ! ***", "<|endoftext|>, <|ENDOFTEXT|> foo<|endoftext|>. ª º µ",
             "", " . \n\n,, 'S'", "漢字, ไทย. ab\x85c d e"]
    whole = [made.ids for made in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]
    made = packing.word_encoder(TOKENIZER).encode(texts)
    assert [np.frombuffer(b"".join(text), "<u4").tolist() for text in made] == whole


def test_sentences_end_after_marks_and_at_line_breaks():
    encoder = packing.word_encoder(TOKENIZER)
    texts = ["One. Two!  Three?\nfour\n\n five. ", "", " ", "\n", "no end", ". .a b", "Café. 中文。 x"]
    found = encoder.encode(texts)
    for text, sentences in zip(texts, found, strict=True):
        assert sentences == [b"".join(made) for made in encoder.encode(re.split(r"(?<=[.!?]) |\n", text))]
    assert [len(sentences) for sentences in found] == [7, 1, 1, 2, 1, 2, 2]
    assert encoder.encode([]) == []


def test_small_batches_are_encoded_together():
    batches = [pa.record_batch({"text": pa.array([character * 100] * 10)}) for character in "abcdefg"]
    joined = list(common.large_batches(batches, "text", 3000))
    assert [batch.num_rows for batch in joined] == [30, 30, 10]
    assert pa.concat_batches(joined).equals(pa.concat_batches(batches))
