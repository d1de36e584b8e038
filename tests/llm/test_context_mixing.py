import math
import pickle
import zlib
from collections import Counter

import numpy as np
import pytest

from hourglass import session
from hourglass.llm import context_mixing

from .rows import ODD, by_id, prose, table


def test_counts_and_base_score_match_a_literal_count(spark):
    texts = ODD + [prose(k, 80, 300) for k in range(60)] + ["Hot words " * 400] * 3
    found = by_id(context_mixing.score_texts(table(spark, texts)))
    tokens = {k: (text or "").encode().lower().split() + [None] for k, text in enumerate(texts, 1)}
    held_out = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in tokens}
    counts = Counter(token for k in tokens if not held_out[k] for token in tokens[k])
    total, distinct = counts.total(), len(counts)
    for k, own in tokens.items():
        row = found[k]
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[k], len(own), sum(x in counts for x in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_long_words_that_training_lacks_have_finite_scores(spark):
    """Each text has a made-up word of 3,000 letters of its own, as text without spaces has."""
    texts = [prose(k, 20) + " " + prose(-k, 800).replace(" ", "")[:3000] for k in range(40)]
    found = [row for row in context_mixing.score_texts(table(spark, texts)).collect() if row.held_out]
    assert found and all(row.n_known < row.n_tokens for row in found)
    assert all(math.isfinite(row.score) and math.isfinite(row.bits_per_byte) for row in found)


def test_predicts_held_out_texts_better_than_word_frequencies(spark):
    """Two made-up languages with many rare words that are spelled by a rule."""
    def text(k):
        ending = ("ing", "ova")[k % 2]
        return " ".join(word + ending for word in prose(k, 150, 3000).replace("w", ("th", "zk")[k % 2]).split())

    found = [row for row in context_mixing.score_texts(table(spark, [text(k) for k in range(400)])).collect() if row.held_out]
    assert len(found) > 20 and all(row.score > row.base_score for row in found)


def test_probabilities_of_a_words_next_byte_sum_to_one():
    """All bytes that may follow the same beginning, as a path of choices each."""
    text = b"s this s that s the s other "
    code = context_mixing.byte_tree(np.bincount(np.frombuffer(text, np.uint8), minlength=256))
    assert math.isclose(sum(2.0 ** -code.length), 1)
    tables = np.zeros((2, (1 << context_mixing.TABLE_BITS).sum()), np.float32)
    found = context_mixing.choices(text, code)
    for row in found.slots:
        np.add.at(tables[0], row, 1)
        np.add.at(tables[1], row[found.way], 1)
    # Each next byte is a path of its own; what follows it is left out.
    after = context_mixing.choices(b"".join(b"s th%c " % k for k in range(256) if k != 32), code)
    mixer = context_mixing.Mixer.new()
    total, ones = (np.vstack([table[after.slots], np.zeros(len(after.way))]) for table in tables)
    odds = context_mixing.mixed(mixer, total, ones)[0]
    p = np.where(after.way, 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(odds)))
    lengths, spared = code.length[[k for k in range(256) if k != 32]], code.length[list(b"th")].sum()
    next_byte = [p[first + spared:first + spared + size].prod() for first, size in zip(after.first, lengths)]
    ended = context_mixing.choices(b"s th ", code)
    total, ones = (np.vstack([table[ended.slots], np.zeros(len(ended.way))]) for table in tables)
    odds = context_mixing.mixed(mixer, total, ones)[0]
    end = np.where(ended.way, 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(odds)))[spared:].prod()
    assert math.isclose(sum(next_byte) + end, 1, rel_tol=1e-4)


def test_word_order_counts(spark):
    """Made-up texts in which each word always has the same successor; a held-out text has them in another order."""
    words = [f"w{k}" for k in range(50)]
    ordered, mixed = " ".join(words * 4), " ".join(words[::-1] * 4)
    held_out = [k for k in range(1, 200) if zlib.crc32(str(k).encode()) % 10 == 0][:2]
    found = by_id(context_mixing.score_texts(table(spark, [(k, mixed if k == held_out[1] else ordered) for k in range(1, 200)])))
    assert found[held_out[0]].score > found[held_out[1]].score + 50


def test_blocks_do_not_change_counts(spark, monkeypatch):
    """Contexts that go on over many small blocks are counted as in a single one."""
    docs = table(spark, [prose(k, 60, 12) for k in range(60)])
    pairs = session.cut(context_mixing.count_pairs(docs.selectExpr("text", "0 AS `group`", "false AS held_out")))
    code = context_mixing.byte_tree(np.ones(256))
    tables, none = np.zeros((2, (1 << context_mixing.TABLE_BITS).sum()), np.float32), context_mixing.Shared(*np.zeros((3, 0)))

    def counts(blocks, shared):
        found = {}
        for row in blocks.collect():
            n, here = np.frombuffer(row.n, np.int64), context_mixing.choices(row.text, code)
            total, ones = context_mixing.counted(here, n, tables, shared)
            found |= dict(zip(here.key.tolist(), zip(total[-1], ones[-1])))
        return found

    whole = counts(context_mixing.blocks_of_pairs(pairs.coalesce(1)).coalesce(1), none)
    monkeypatch.setattr(context_mixing, "BLOCK_PAIRS", 3)
    small = session.cut(context_mixing.blocks_of_pairs(pairs))
    assert small.count() > 20 and counts(small, context_mixing.shared_contexts(small, code)) == whole


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (None, None)], [(1, "a"), (1, "a")]])
def test_missing_ids_repeated_rows_and_empty_tables(spark, rows):
    found = context_mixing.score_texts(table(spark, rows)).collect()
    assert len(found) == len(rows) and all(math.isfinite(row.score) for row in found)


def test_common_beginnings_are_computed_once():
    """Pairs in order give the same counts and scores with far fewer choices, also when a beginning has another word before."""
    chunk = context_mixing.chunk_of_texts([prose(k, 60, 300).encode() for k in range(30)], np.arange(30) % 5 == 0)
    text, n = chunk["pairs"], np.frombuffer(chunk["n"], np.int32)
    code = context_mixing.byte_tree(np.bincount(np.frombuffer(text, np.uint8), minlength=256))
    tables, none = np.ones((2, (1 << context_mixing.TABLE_BITS).sum()), np.float32), context_mixing.Shared(*np.zeros((3, 0)))
    found = [context_mixing.choices(text, code, merged=merged) for merged in (False, True)]
    known = [context_mixing.counted(some, n, tables, none) for some in found]
    counts = [dict(zip(some.key.tolist(), zip(total[-1], ones[-1]))) for some, (total, ones) in zip(found, known)]
    scores = [context_mixing.spelled(context_mixing.Mixer.new(), some, *own) for some, own in zip(found, known)]
    assert len(found[1].key) < len(found[0].key) / 2 and counts[0] == counts[1] and np.allclose(*scores)


def test_tables_are_sent_in_compressed_form():
    counts = np.zeros((2, 1 << 16), np.float32)
    counts[:, ::50] = np.arange(1311)
    sent = pickle.dumps(context_mixing.Tables(counts))
    assert len(sent) < counts.nbytes / 10 and (pickle.loads(sent).counts == counts).all()
