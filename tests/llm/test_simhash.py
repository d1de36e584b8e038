from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hourglass.llm import simhash

from .rows import ODD, by_id, prose, table


def literal_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values, max_bits):
    """The smallest key that each key reaches over links between all pairs of values."""
    least = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(values, 2):
            low = min(least[a], least[b])
            if (values[a] ^ values[b]).bit_count() <= max_bits and (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return least


def test_fingerprints_and_groups_match_all_pairs(spark):
    texts = ODD + [prose(k, 300) for k in range(20)]
    texts += [text + " more" for text in texts[-20:]] + [texts[-1]] * 50
    found = by_id(simhash.near_duplicates(table(spark, texts), shingle_words=4, max_bits=4))
    expected = {k: literal_fingerprint(text) for k, text in enumerate(texts, 1)}
    least = groups(expected, 4)
    assert {k: (row.fingerprint, row.component_id) for k, row in found.items()} == {
        k: (f"{value:016x}", least[k]) for k, value in expected.items()}


@pytest.mark.parametrize("held", [4_000_000, 3000])
def test_no_link_within_the_distance_is_lost(spark, monkeypatch, held):
    """Chains of fingerprints up to 6 bits apart, also where variants must be split up to fit a task."""
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", held)
    random = np.random.default_rng(3)
    values = [int(x) for x in random.integers(0, 1 << 63, 30)]
    for _ in range(120):
        flipped = random.choice(64, random.integers(1, 7), replace=False)
        values.append(values[random.integers(len(values))] ^ sum(1 << int(bit) for bit in flipped))
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fp long"), 4).collect()
    unsigned = dict(zip(signed, values))
    found = {x: x for x in values}
    for _ in range(len(values)):
        for a, b in links:
            found[unsigned[a]] = found[unsigned[b]] = min(found[unsigned[a]], found[unsigned[b]])
    assert found == groups({x: x for x in values}, 4)


def test_missing_ids_and_empty_tables(spark):
    found = simhash.near_duplicates(table(spark, [(None, "a b"), (5, "a b"), (5, "a b")]))
    assert found.where("component_id = 5").count() == 3 and found.where(F.col("doc_id").isNull()).count() == 1
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(table(spark, ["a"]), max_bits=3).count()
