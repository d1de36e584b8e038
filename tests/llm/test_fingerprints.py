import hashlib

import numpy as np

from hourglass.llm import fingerprints

from .rows import ODD, by_id, prose, table


def test_compares_each_text_with_its_edit_and_the_next(spark):
    texts = ODD + [prose(k, 50 * k) for k in range(1, 12)] + [prose(5, 250), None]
    found = by_id(fingerprints.compare_with_edits(table(spark, texts)))
    whole = [text or "" for text in texts]
    for k, text in enumerate(whole):
        following = whole[k - 1]
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        row = found[k + 1]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if changed == text:
            assert row.near_edited == 1 and row.fingerprint == row.edited_fingerprint
    prints = {}
    for k, text in enumerate(whole, 1):
        prints.setdefault(text, set()).add(found[k].fingerprint)
    assert all(len(x) == 1 for x in prints.values()) and len({*map(str, prints.values())}) == len(prints)
    long = [found[k + 1] for k in range(len(ODD) + 4, len(whole) - 2)]
    assert all(0.25 < row.near_edited < 0.75 and row.near_next < 0.1 for row in long)


def test_peeling_recovers_the_share_in_common():
    """Differences from none to all paragraphs, so that small tables fail and larger ones are tried."""
    random = np.random.default_rng(1)
    digests = random.integers(0, 1 << 63, 3000).astype(np.uint64)
    for shared in (0, 1, 500, 2990, 3000):
        other = np.append(digests[:shared], random.integers(0, 1 << 63, 3000 - shared).astype(np.uint64))
        owner = np.zeros(3000, np.int64)
        assert np.isclose(fingerprints.likeness((digests, owner), (other, owner), 1)[0], shared / 3000)


def test_one_row_missing_ids_repeated_rows_and_empty_tables(spark):
    alone = fingerprints.compare_with_edits(table(spark, ["abcd"])).first()
    assert alone.near_next == 1 and alone.edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert fingerprints.compare_with_edits(table(spark, [(None, "a"), (None, None), (2, "b"), (2, "b"), (3, "c")])).count() == 5
    assert fingerprints.compare_with_edits(table(spark, [(None, "a"), (None, "b")])).count() == 2
    assert fingerprints.compare_with_edits(table(spark, [])).count() == 0
