import hashlib
import uuid

from hourglass import session
from hourglass.llm.digest_index import DigestIndex

from .rows import ODD, by_id, table


def new_index(spark):
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", session.new_output_path(spark, "digests"), 3)


def lower(text):
    return (text or "").encode().lower()


def test_decisions_match_grouping_by_text(spark):
    texts = ODD + ["Same", "same", "sAME", "É É", None, "日本語 😀 TEXT"] + ["hot"] * 300
    found = by_id(new_index(spark).add(table(spark, texts)))
    groups = {}
    for k, text in enumerate(texts, 1):
        groups.setdefault(lower(text), []).append(k)
    for k, text in enumerate(texts, 1):
        ids = groups[lower(text)]
        assert found[k][1:] == (max(ids), len(ids), k == max(ids), hashlib.sha256(lower(text)).hexdigest())


def test_a_later_batch_gives_way_to_the_index(spark):
    index = new_index(spark)
    index.add(table(spark, ["a", "b"])).collect()
    found = by_id(index.add(table(spark, ["B", "c", "c"], first_id=10)))
    assert [(found[k].keep_id, found[k].kept) for k in (10, 11, 12)] == [(2, False), (12, False), (12, True)]
    assert spark.table(index.name).count() == 3


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a"), (7, "a"), (7, "a"), (None, "b")]
    found = new_index(spark).add(table(spark, rows)).collect()
    assert sorted((row.text_sha256[:4], row.doc_id or 0, row.kept) for row in found) == sorted(
        [(hashlib.sha256(b"a").hexdigest()[:4], *x) for x in ((0, False), (7, True), (7, True))]
        + [(hashlib.sha256(b"b").hexdigest()[:4], 0, True)])
    assert new_index(spark).add(table(spark, [])).count() == 0


def test_runs_without_python(spark):
    plan = new_index(spark).add(table(spark, ["a"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
