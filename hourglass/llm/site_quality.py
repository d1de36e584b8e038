"""Quality of documents in the light of their site: hierarchical empirical Bayes.

A classifier gives each document's own evidence. Its sums over hosts, and over paths within hosts, give each
site's rate of good documents, drawn towards the level above by as much as its size and the spread between
sites warrant. A document's score combines its evidence with the rate of its path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass import session
from hourglass.llm import common

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
#: Characters whose share of a text is a feature, one group each.
GROUPS = [UPPER, LOWER, b"0123456789", b" \t", b"\n", b".", b",", b"!?", b"|", b"#$%&*@^~_=+<>/\\{}[]", b"-:;'\"()", bytes(range(128, 256))]
FEATURES = len(GROUPS) + 4


def features(text: str) -> list[float]:
    """Shares of character groups, length, and how much words and lines repeat."""
    data = text.encode()
    size = max(len(data), 1)
    words, lines = data.split(), data.split(b"\n")
    shares = [(len(data) - len(data.translate(None, group))) / size for group in GROUPS]
    return [x ** 0.5 for x in shares] + [np.log1p(len(data)) / 10, len(set(words)) / max(len(words), 1),
                                         len(set(lines)) / len(lines), min(len(data) / max(len(words), 1), 50) / 10]


def train(rows: np.ndarray, good: np.ndarray, steps: int = 40) -> np.ndarray:
    """Weights of a logistic regression on the features and their products, by Newton's method."""
    x = expand(rows)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def expand(rows: np.ndarray) -> np.ndarray:
    a, b = np.triu_indices(FEATURES)
    return np.hstack([np.ones((len(rows), 1)), rows, rows[:, a] * rows[:, b]])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, label_col: str = "quality") -> np.ndarray:
    """Trains the document classifier on at most ``sample_rows`` labelled texts, picked by a hash of their ids.

    ``docs`` has ``doc_id, text``. Every fifth id by crc32 is left out. Null labels don't count; without any
    label all evidence is neutral.
    """
    known = labels.where(labels[label_col].isNotNull() & (common.crc_bucket(labels["doc_id"], 5) != 0))
    known = known.groupBy("doc_id").agg((F.max(label_col) > 0).cast("int").alias("good"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).collect()
    chosen = docs.sparkSession.createDataFrame(known, "doc_id long, good int")
    rows = docs.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).collect()
    if not rows:
        return np.zeros(1 + FEATURES + FEATURES * (FEATURES + 1) // 2)
    rows.sort(key=lambda row: row.doc_id)
    return train(np.array([features(row.text) for row in rows]), np.array([row.good for row in rows], float))


def shrunk(groups: DataFrame, total: str, count: str, above: Column, within: list[str]) -> DataFrame:
    """Adds ``strength``: how many documents of evidence the level above is worth to these groups.

    By the method of moments: the wider the groups' rates are spread beyond what chance explains, the less.
    ``within`` names columns that must stay apart; groups without documents don't occur.
    """
    rate = F.col(total) / F.col(count)
    spread = groups.agg(
        F.sum(F.col(count) * (rate - above) ** 2).alias("between"), F.sum(above * (1 - above)).alias("chance"),
        (F.sum(count) - F.sum(F.col(count) ** 2) / F.sum(count)).alias("size"), F.avg(above * (1 - above)).alias("noise")).first()
    variance = max(((spread.between or 0) - (spread.chance or 0)) / max(spread.size or 0, 1), 1e-6)
    return groups.withColumn("strength", F.lit(float(min(max((spread.noise or 0) / variance - 1, 1.0), 1e6))))


def score_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Scores every document's quality from its text and the rates of good documents on its host and path.

    Returns ``doc_id, text_score, host_rate, path_rate, score`` (all from 0 to 1) and ``kept`` (score at least 0.5).
    A null text is empty; null hosts and paths are sites of their own; repeated rows score alike; an empty table
    gives an empty result. Other columns are ignored.
    """
    spark = common.text_session(docs.sparkSession)
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                       F.xxhash64(F.lit(1), host).alias("host"), F.xxhash64(F.lit(2), host, path).alias("path"))
    weights = spark.sparkContext.broadcast(fit(rows.select("doc_id", "text"), labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                odds = expand(np.array([features(x) for x in batch["text"].to_pylist()])) @ weights.value
                yield pa.record_batch([batch["doc_id"], batch["host"], batch["path"], pa.array(1 / (1 + np.exp(-np.clip(odds, -12, 12))))],
                                      names=["doc_id", "host", "path", "p"])

    rows = session.cut(rows.mapInArrow(run, "doc_id long, host long, path long, p double"))
    paths = session.cut(rows.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("size")))
    every = paths.agg(F.sum("good") / F.sum("size")).first()[0]
    overall = F.lit(min(max(0.5 if every is None else every, 1e-4), 1 - 1e-4))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("size").alias("host_size"))
    hosts = shrunk(hosts, "host_good", "host_size", overall, ["host"])
    hosts = session.cut(hosts.select("host", ((F.col("host_good") + F.col("strength") * overall) / (F.col("host_size") + F.col("strength"))).alias("host_rate"),
                                     F.col("host_size")))
    sizes = paths.groupBy("host").agg(F.count("*").alias("paths"))
    paths = session.cut(common.join_groups(paths, hosts.join(sizes, "host"), "host", "paths"))
    paths = session.cut(shrunk(paths, "good", "size", F.col("host_rate"), ["host", "path"]).select("path", "good", "size", "strength", "host_rate"))
    joined = common.join_groups(rows, paths, "path", "size")
    # A document's own evidence counts once, so it is taken out of its path's sums.
    rate = (F.col("good") - F.col("p") + F.col("strength") * F.col("host_rate")) / (F.col("size") - 1 + F.col("strength"))
    odds = F.log(F.col("p") / (1 - F.col("p"))) + F.log(F.col("path_rate") / (1 - F.col("path_rate"))) - F.log(overall / (1 - overall))
    return (joined.withColumn("path_rate", F.least(F.greatest(rate, F.lit(1e-4)), F.lit(1 - 1e-4)))
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", F.col("p").alias("text_score"), "host_rate", "path_rate", "score", (F.col("score") >= 0.5).alias("kept")))
