"""Toxicity scores from subwords: character n-gram vectors, averaged and classified by a linear softmax.

A word is the average of the vectors of its n-grams, a text the average of its words, and vectors and classifier
are trained together. A misspelling that was never seen still shares most n-grams with the word it stands for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass import session
from hourglass.llm import common

LENGTHS = (3, 4, 5)
BUCKET_BITS = 17
SIZE = 4
#: Letters and digits of ASCII, and everything beyond ASCII, belong to words.
IN_WORD = np.array([chr(k).isalnum() or k == 128 for k in range(129)])
FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], np.uint32)


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of all texts: bucket, share in the text's average, and number of the text.

    Words are in lower case with one boundary sign on either side.
    """
    codes = np.frombuffer(" ".join(["", *texts, ""]).lower().encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.array([len(x.lower()) + 1 for x in texts])
    letter = IN_WORD[np.minimum(codes, 128)]
    text = np.repeat(np.arange(len(texts) + 1), np.append(sizes, len(codes) - sizes.sum()))
    letter &= np.append(False, text[1:] == text[:-1])
    codes = np.where(letter, codes, 1).astype(np.uint32)
    word = np.cumsum(letter & ~np.append(False, letter[:-1])) - 1
    buckets, owners = [], []
    hashed, inside = codes * FACTORS[0], np.ones(len(codes), bool)
    for n in range(2, max(LENGTHS) + 1):
        hashed = hashed[:-1] + codes[n - 1:] * FACTORS[n - 1]
        if n > 2:
            inside = inside[:-1] & letter[n - 2:-1]
        else:
            inside = inside[:-1]
        if n in LENGTHS:
            at = np.flatnonzero(inside)
            mixed = (hashed[at] ^ (hashed[at] >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            buckets.append((mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64))
            owners.append(word[at + 1])
    bucket, owner = np.concatenate(buckets), np.concatenate(owners)
    of_word = text[np.flatnonzero(letter & ~np.append(False, letter[:-1]))]
    share = 1 / np.maximum(np.bincount(owner, minlength=len(of_word)), 1)
    share = share / np.bincount(of_word, minlength=len(texts))[of_word]
    return bucket, share[owner], of_word[owner]


@dataclass
class Model:
    """What scoring needs of the trained vectors: each n-gram's part in the toxic class's log-odds."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of the toxic class for each text."""
        bucket, share, text = subwords(texts)
        odds = np.bincount(text, self.weights[bucket] * share, len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train(texts: list[str], toxic: np.ndarray, steps: int = 1000, batch: int = 64, rate: float = 1.0,
          seed: int = 7) -> Model:
    """Trains n-gram vectors and a softmax over their averages, with step sizes that adapt to each number."""
    random = np.random.default_rng(seed)
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(1 << BUCKET_BITS), 4.0 if toxic.any() else -4.0)
    parts = []
    for text in texts:
        bucket, share, _ = subwords([text])
        seen, at = np.unique(bucket, return_inverse=True)
        parts.append((seen.astype(np.int32), np.bincount(at, share).astype(np.float32)))
    vectors = random.normal(0, 0.1, (SIZE, 1 << BUCKET_BITS))
    softmax, bias = random.normal(0, 1, (2, SIZE)), np.zeros(2)
    squares = [np.full_like(x, 1e-8) for x in (vectors, softmax, bias)]
    for _ in range(max(1, steps * batch // len(texts))):
        order = random.permutation(len(texts))
        for start in range(0, len(order), batch):
            some = order[start:start + batch]
            bucket = np.concatenate([parts[k][0] for k in some])
            share = np.concatenate([parts[k][1] for k in some])
            text = np.repeat(np.arange(len(some)), [len(parts[k][0]) for k in some])
            held = vectors[:, bucket]
            mean = np.stack([np.bincount(text, row * share, len(some)) for row in held])
            odds = softmax @ mean + bias[:, None]
            error = np.exp(odds - odds.max(axis=0))
            error = (error / error.sum(axis=0) - np.stack([1 - toxic[some], toxic[some]])) / len(some)
            seen, at = np.unique(bucket, return_inverse=True)
            back = softmax.T @ error
            steps = (np.stack([np.bincount(at, row[text] * share, len(seen)) for row in back]), error @ mean.T, error.sum(axis=1))
            squares[0][:, seen] += steps[0] ** 2
            vectors[:, seen] -= rate * steps[0] / np.sqrt(squares[0][:, seen])
            for value, square, step in zip((softmax, bias), squares[1:], steps[1:]):
                square += step ** 2
                value -= rate / 3 * step / np.sqrt(square)
    change = softmax[1] - softmax[0]
    return Model(change @ vectors, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Model:
    """Trains on at most ``rows_per_class`` labelled texts of each class, picked by a hash of their ids.

    Every fifth id by crc32 is left out of training. The classes' shares among all labels, not in the sample,
    set the level of the scores. Null labels and labels without a text don't count; of
    several labels for an id the highest does. With fewer than two classes the score is the same for all texts.
    """
    spark = common.text_session(docs.sparkSession)
    known = labels.where(labels[label_col].isNotNull() & (common.crc_bucket(labels["doc_id"], 5) != 0))
    known = known.groupBy("doc_id").agg((F.max(label_col) > 0).cast("int").alias("toxic"))
    known = known.join(docs.select(docs[id_col].cast("long").alias("doc_id")).distinct(), "doc_id", "left_semi")
    known = session.cut(known)
    shares = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for k in (0, 1)]
    picked = picked[0].unionByName(picked[1]).collect()
    chosen = spark.createDataFrame(picked, "doc_id long, toxic int")
    rows = common.texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda row: row.doc_id)
    toxic = np.array([row.toxic for row in rows], float)
    model = train([row.text for row in rows], toxic)
    if len(shares) == 2:
        model.bias += np.log(shares[1] / shares[0]) - np.log(toxic.sum() / (len(toxic) - toxic.sum()))
    return model


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row: the probability that a text is toxic, and whether it is at least 0.5.

    A null, empty or wordless text gets the score of the classifier alone. Repeated rows score alike; an empty
    table gives an empty result. Other columns of ``docs`` are ignored.
    """
    shared = common.text_session(docs.sparkSession).sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.small_batches(batches, "text", 1 << 20):
            score = shared.value.score(batch["text"].to_pylist())
            yield pa.record_batch([batch["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                  names=["doc_id", "score", "predicted"])

    return common.texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; all columns stay as they are."""
    shared = common.text_session(docs.sparkSession).sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        cuts = np.cumsum(texts.str.len().to_numpy(np.int64)) >> 20
        return pd.Series(np.concatenate([shared.value.score(part.tolist()) for _, part in texts.groupby(cuts)] or [[]]), dtype=float)

    return docs.where(score(F.coalesce(docs[text_col], F.lit(""))) < 0.5)
