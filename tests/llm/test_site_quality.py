import zlib

import pytest
from pyspark.sql import functions as F

from hourglass.llm import site_quality

from .rows import ODD, prose, table

LABELS = "doc_id long, quality int, toxic int"


def junk(k):
    return f"$$$ {k} >>> BUY!!! " * (5 + k % 7)


def test_ranks_held_out_texts_and_shrinks_small_sites(spark):
    texts = [junk(k) if k % 3 == 0 else prose(k, 60 + k) + "." for k in range(1, 400)]
    docs = table(spark, texts).withColumn("host", F.when(F.col("doc_id") % 3 == 0, "bad").otherwise("good"))
    docs = docs.unionByName(table(spark, [(1000, junk(3))]).withColumn("host", F.lit("new")))
    labels = spark.createDataFrame([(k, int(k % 3 != 0), None) for k in range(1, 400)], LABELS)
    found = {row.doc_id: row for row in site_quality.score_documents(docs, labels, F.col("host"), F.col("lang")).collect()}
    held_out = [k for k in range(1, 400) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert len(found) == 400 and sum(found[k].kept == (k % 3 != 0) for k in held_out) > 0.95 * len(held_out)
    assert found[3].host_rate < found[1000].host_rate < found[1].host_rate


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_rows(spark, labelled):
    docs = table(spark, [*enumerate(ODD, 1), (None, "x"), (1, None)])
    labels = spark.createDataFrame([(2, 1, None), (2, 0, None), (3, None, None), (4, 0, 1), (77, 1, 1)] if labelled else [], LABELS)
    found = site_quality.score_documents(docs, labels, docs["source"], docs["lang"]).collect()
    assert len(found) == len(ODD) + 2 and all(0 <= row.score <= 1 for row in found)
    assert site_quality.score_documents(docs.limit(0), labels, docs["source"], docs["lang"]).count() == 0
