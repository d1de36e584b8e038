"""Prepares a corpus for training: toxic texts, copies and repeated passages go, and the rest is packed.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it kept; ``run`` writes each
result as Parquet and reads it again for the next. All stages but the last return the columns they were given.
Documents are dropped by id and text together, so another text with the same id stays. Rows without an id give way to
copies that have one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass import session
from hourglass.llm import common, packing, queries, repeated_passages, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out texts that are classified as toxic."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, common.read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each set of equal texts, and one row of each set of equal rows."""
    common.text_session(spark)
    decided = queries.new_index(spark).add(docs)
    digest = F.sha2(common.ascii_lower(F.coalesce(docs["text"], F.lit(""))), 256)
    return common.drop_texts(docs, decided.where(~F.col("kept")), digest).dropDuplicates()


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return common.drop_texts(docs, groups.where("NOT doc_id <=> component_id"), F.sha2(F.coalesce(docs["text"], F.lit("")), 256))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 35 words or more that occur more than once; all else stays as it is, line breaks included."""
    cut = repeated_passages.remove_repeats(docs, window_words=35, keep=tuple(docs.columns), layout=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("row.n_chars"))}
    return cut.select(*[changed.get(name, F.col("row")[name]).cast(docs.schema[name].dataType).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2,048 tokens; returns their pieces with the token ids."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed pieces."""
    docs = common.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = session.new_output_path(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
