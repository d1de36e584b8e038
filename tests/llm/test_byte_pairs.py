import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from hourglass.llm import byte_pairs

from .rows import ODD, by_id, prose, table

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.encoder(RANKS).vocabulary


def test_same_ids_as_the_public_encoder(spark, vocabulary):
    expected = tiktoken.Encoding("expected", pat_str=byte_pairs.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    chosen = random.Random(2)
    texts = ODD + [prose(1, 500), "-" * 900, " " * 99 + "x", "ab" * 700]
    texts += ["".join(chosen.choice("aab \n\x1c\x85 　'stre1é中😀.!-=") for _ in range(40)) for _ in range(800)]
    found = by_id(byte_pairs.token_digests(table(spark, texts), RANKS))
    for k, text in enumerate(texts, 1):
        ids = expected.encode_ordinary(text or "")
        assert found[k][1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                hashlib.sha256((text or "").encode()).hexdigest())


def test_appends_and_edits_agree_with_encoding_anew(vocabulary):
    chosen = random.Random(3)
    for _ in range(200):
        text = "".join(chosen.choice("abethinrs") for _ in range(chosen.randint(0, 300))).encode()
        start = chosen.randint(0, len(text))
        stop = chosen.randint(start, min(len(text), start + 5))
        new = b"the"[:chosen.randint(0, 3)]
        prefixes = byte_pairs.Prefixes(vocabulary, text)
        redone = prefixes.replace(start, stop, new)
        assert prefixes.last == byte_pairs.Prefixes(vocabulary, text[:start] + new + text[stop:]).last
        assert redone <= len(prefixes.data) - start
        prefixes.append(b"ing")
        assert prefixes.last == byte_pairs.Prefixes(vocabulary, prefixes.data).last


def test_missing_ids_and_empty_tables(spark):
    assert [row.doc_id for row in byte_pairs.encode_documents(table(spark, [(None, "a")]), RANKS).collect()] == [None]
    assert byte_pairs.encode_documents(table(spark, []), RANKS).count() == 0
