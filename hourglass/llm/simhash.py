"""Near-duplicate texts by SimHash: fingerprints of word shingles, linked when few bits differ.

Fingerprints within ``2 r`` bits of each other meet in the middle: each of them has a variant, at most
``r`` flipped bits away, that is also a variant of the other. So every fingerprint stands for all its
variants within ``r`` bits, and equal variants make links. Any two owners of one variant are at most
``2 r`` bits apart, so a group of equal variants is linked as a chain to its smallest member, never as
all pairs, and no link between different components can be lost.

A 64-bit fingerprint has 2,081 variants within 2 bits. They are not shuffled one by one: variants are
dealt out by their leading bits, so a fingerprint travels once for each combination of leading bits that
its variants have, and the task that owns the combination makes the variants there.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass import session
from hourglass.llm import common

BITS = 64
SEED = 42
#: Variants that a task holds at a time; more are split by further bits, which changes no result.
VARIANTS_AT_ONCE = 4_000_000


def fingerprint(text: str, shingle_words: int) -> int:
    """Bit i is 1 if it is set in over half the hashes of the text's shingles; 0 for a text without words."""
    words = b" ".join(text.encode().lower().split())
    if not words:
        return 0
    ends = np.append(np.flatnonzero(np.frombuffer(words, np.uint8) == 32), len(words))
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(ends) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(words[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, 1 << 14):
        ones += np.unpackbits(hashes[k:k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, text_sha256, fp`` of each row; ``fp`` is the fingerprint's 64 bits as a signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle_words) for x in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch([batch["doc_id"], batch["text_sha256"], pa.array(found.view(np.int64))], names=["doc_id", "text_sha256", "fp"])

    return docs.withColumn("text_sha256", F.sha2("text", 256)).mapInArrow(run, "doc_id long, text_sha256 string, fp long")


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value in the links (a, b) with the smallest value that the links lead to."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        new = new[new]
        if (new == label).all():
            return values, values[label]
        label = new


def variant_links(fps: np.ndarray, variants: np.ndarray, left: np.ndarray, free: int,
                  max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between owners of equal variants, as (fingerprint, smallest fingerprint linked to it here).

    ``variants`` are the fingerprints with all but their ``free`` lowest bits settled; ``left`` is how many
    of those may still be flipped. Too many variants for one array are split by the highest free bit.
    """
    if len(fps) < 2:
        return
    counts = np.array([sum(math.comb(free, k) for k in range(r + 1)) for r in range(int(left.max()) + 1)])
    if free and counts[left].sum() > VARIANTS_AT_ONCE:
        flip = np.uint64(1 << (free - 1))
        one, may = (variants & flip) > 0, left > 0
        for side in (one, ~one):
            other = ~side & may
            yield from variant_links(np.concatenate([fps[side], fps[other]]),
                                     np.concatenate([variants[side], variants[other] ^ flip]),
                                     np.concatenate([left[side], left[other] - 1]), free - 1, max_bits)
        return
    made, owners = [], []
    for k in range(len(counts)):
        masks = np.array([sum(1 << i for i in bits) for bits in combinations(range(free), k)], np.uint64)
        able = np.flatnonzero(left >= k)
        made.append((variants[able][:, None] ^ masks).ravel())
        owners.append(np.repeat(able, len(masks)))
    variant, owner = np.concatenate(made), np.concatenate(owners)
    # Most variants have one owner. A sort of the values alone finds the others' slots in a small table,
    # and only variants in those slots are sorted together with their owners.
    ordered = np.sort(variant)
    slots = np.zeros(1 << 22, bool)
    slots[common.mix(ordered[1:][ordered[1:] == ordered[:-1]]) >> np.uint64(42)] = True
    shared = slots[common.mix(variant) >> np.uint64(42)]
    variant, owner = variant[shared], owner[shared]
    order = np.argsort(variant, kind="stable")
    variant, owner = variant[order], owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1])
    a, b = np.divmod(np.unique(owner[same] * len(fps) + owner[same + 1]), len(fps))
    near = np.bitwise_count(fps[a] ^ fps[b]) <= max_bits
    if near.any():
        yield roots(fps[a[near]], fps[b[near]])


def fingerprint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that join all distinct fingerprints ``fp`` at most ``max_bits`` bits apart."""
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the radius of the variants")
    radius = max_bits // 2
    variants = fps.count() * sum(math.comb(BITS, k) for k in range(radius + 1))
    lead = min(24, max(4, math.ceil(math.log2(variants / VARIANTS_AT_ONCE + 1))))
    flips = [(sum(1 << i for i in bits), radius - k) for k in range(radius + 1) for bits in combinations(range(lead), k)]
    dealt = fps.select("fp", F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.lit(r).alias("left")) for m, r in flips])
                                       ).alias("flip"))
    dealt = dealt.select("fp", F.shiftrightunsigned("fp", BITS - lead).bitwiseXOR(F.col("flip.m")).alias("head"),
                         F.col("flip.left").alias("left"))
    tasks = max(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")), (1 << lead) // 8)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[batch[k].to_numpy() for k in ("fp", "head", "left")] for batch in batches]
        if not rows:
            return
        fp, head, left = (np.concatenate(x) for x in zip(*rows))
        fp, shift = fp.view(np.uint64), np.uint64(BITS - lead)
        settled = (fp & np.uint64((1 << (BITS - lead)) - 1)) | (head.astype(np.uint64) << shift)
        for a, b in variant_links(fp, settled, left.astype(np.int64), BITS - lead, max_bits):
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition(tasks, "head").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Groups texts whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns, for every row, ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the smallest id in
    the group), ``linked_texts`` (how many rows share the fingerprint) and ``text_sha256``. Words are runs of anything but
    ASCII white space, with A-Z in lower case. Null, empty and blank texts all have fingerprint 0 and link
    like any other; repeated rows keep their own rows; a null id is never a ``component_id`` unless the whole
    group has none; an empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    common.text_session(docs.sparkSession)
    rows = session.cut(fingerprints(common.texts(docs, id_col, text_col), shingle_words))
    groups = session.cut(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("linked_texts")))
    joined = common.connected_components(fingerprint_links(groups.select("fp"), max_bits))
    members = groups.join(joined, groups["fp"] == joined["node"], "left").select(
        "fp", "first_id", "linked_texts", F.coalesce("component", "fp").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = session.cut(members.join(smallest, "component").select("fp", "linked_texts", "component_id"))
    return common.join_groups(rows, members, "fp", "linked_texts").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "linked_texts", "text_sha256")
