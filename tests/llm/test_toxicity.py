import zlib

from hourglass.llm import toxicity

from .rows import ODD, prose, table

LABELS = "doc_id long, quality int, toxic int"


def test_finds_unseen_misspellings(spark):
    """``grumblewort`` stands for an insult; held-out texts spell it in ways that training has not seen."""
    def text(k):
        spelling = ("grumblewort", "grumblewart", "Grumbleworts")[k % 3] if zlib.crc32(str(k).encode()) % 5 else "grumblewortt"
        return prose(k, 8, 60) + (f" {spelling} " if k % 4 == 0 else " ") + prose(-k, 4, 60)

    docs = table(spark, [text(k) for k in range(1, 600)])
    labels = spark.createDataFrame([(k, None, int(k % 4 == 0)) for k in range(1, 600)], LABELS)
    found = {row.doc_id: row for row in toxicity.score_texts(docs, toxicity.fit(docs, labels)).collect()}
    held_out = [k for k in found if zlib.crc32(str(k).encode()) % 5 == 0]
    assert sum(found[k].predicted == (k % 4 == 0) for k in held_out) > 0.9 * len(held_out)


def test_odd_rows_and_what_is_left(spark):
    docs = table(spark, [*enumerate(ODD, 1), (None, "x"), (1, None)])
    for rows in ([], [(1, 1, 1), (1, 0, 0), (3, None, None), (4, 0, 0), (77, 1, 1)], [(k, 0, 0) for k in range(1, 9)]):
        model = toxicity.fit(docs, spark.createDataFrame(rows, LABELS))
        found = toxicity.score_texts(docs, model).collect()
        assert len(found) == len(ODD) + 2 and all(0 <= row.score <= 1 for row in found)
        left = toxicity.without_toxic(docs, model)
        assert left.columns == docs.columns and left.count() == sum(not row.predicted for row in found)
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
