import os

import corpus_pipeline
from hourglass import session

from .rows import ODD, prose, table


def tables(spark, texts):
    folder = session.new_output_path(spark, "tables")
    table(spark, texts).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(k, 1, int("grumblewort" in (text or ""))) for k, text in enumerate(texts, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_each_stage_takes_out_what_it_should(spark):
    """``grumblewort`` stands for an insult."""
    plain = [prose(k, 150) for k in range(1, 80)]
    passage = prose("passage", 50)
    texts = plain + [f"grumblewort {prose(k, 4)} grumblewort you grumblewort" for k in range(200, 240)]
    copy, near, first_passage = len(texts) + 1, len(texts) + 2, len(texts) + 3
    texts += [plain[0].upper(), plain[1] + " end", f"{prose(300, 90)} {passage} a", f"{prose(301, 90)} {passage} b"]
    folder = tables(spark, texts)
    docs, kept = spark.read.parquet(os.path.join(folder, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = session.cut(stage(spark, docs, folder))
        assert docs.columns == columns
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    assert not any("grumblewort" in text for text in kept["toxicity"].values()) and len(kept["toxicity"]) == len(plain) + 4
    assert kept["toxicity"].keys() - kept["exact dedup"].keys() == {1}
    assert near not in kept["near dedup"] and {2, copy} <= kept["near dedup"].keys()
    assert kept["repeated passages"][first_passage] == f"{prose(300, 90)} a" and kept["repeated passages"][3] == plain[2]


def test_another_text_with_the_id_of_a_copy_stays(spark):
    """Ids 1 and 2 have two made-up texts each; one of id 1 is a copy and one of id 2 a near copy."""
    texts = {k: prose(k, 150) for k in range(4)}
    docs = table(spark, [(1, texts[0]), (1, texts[1]), (3, texts[0]), (2, texts[2]), (2, texts[3]), (0, texts[2] + " end"), (None, texts[0])])
    docs = session.cut(corpus_pipeline.drop_copies(spark, docs, ""))
    assert {(row.doc_id, row.text) for row in docs.collect()} == {
        (1, texts[1]), (3, texts[0]), (2, texts[2]), (2, texts[3]), (0, texts[2] + " end")}
    docs = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert {row.doc_id: row.text for row in docs.collect()} == {
        1: texts[1], 3: texts[0], 2: texts[3], 0: texts[2] + " end"}


def test_layout_survives_a_cut(spark):
    """Two made-up texts that share a passage and have lines and indentation around it."""
    passage = prose("passage", 50)
    docs = table(spark, [f"first\n  indented line\n\n{passage}\n\tlast  line\n", f"{passage}\n\n  other"])
    found = {row.doc_id: (row.text, row.n_chars) for row in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert found == {1: ("first\n  indented line\n\nlast  line\n", 34), 2: ("other", 5)}


def test_runs_over_odd_rows_and_empty_tables(spark):
    assert corpus_pipeline.run(spark, tables(spark, ODD + ["a", None])).count() > 0
    assert corpus_pipeline.run(spark, tables(spark, [])).count() == 0
