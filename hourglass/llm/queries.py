"""The text operators over a folder of tables, each ``(spark, tables_dir)``, with production settings.

Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass import session
from hourglass.llm import (byte_pairs, common, context_mixing, digest_index, fingerprints, packing, repeated_passages,
                           simhash, site_quality, toxicity, warc, word_transducer)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return fingerprints.compare_with_edits(common.read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most 4 differing bits."""
    return simhash.near_duplicates(common.read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def byte_pair_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    return byte_pairs.token_digests(common.read_table(spark, tables_dir, "documents"), ranks)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probabilities of all documents under a model of the other ones."""
    return context_mixing.score_texts(common.read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, with their source as host and their language as path."""
    docs = common.read_table(spark, tables_dir, "documents")
    return site_quality.score_documents(docs, common.read_table(spark, tables_dir, "labels"), docs["source"], docs["lang"])


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of 2,048 tokens."""
    pieces = packing.pack_documents(common.read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    docs = common.read_table(spark, tables_dir, "documents")
    scored = toxicity.score_texts(docs, toxicity.fit(docs, common.read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (common.crc_bucket(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages as WARC records with payloads stored once, and lists the archive."""
    path = session.new_output_path(spark, "archive")
    warc.write_archive(common.read_table(spark, tables_dir, "pages"), path, captured_at="2024-07-01T00:00:00Z")
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without passages of 35 words or more that occur more than once."""
    kept = repeated_passages.remove_repeats(common.read_table(spark, tables_dir, "documents"), window_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds all documents to a new index of digests and tells which stay."""
    docs = common.read_table(spark, tables_dir, "documents")
    return new_index(spark).add(docs)


def new_index(spark: SparkSession) -> digest_index.DigestIndex:
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return digest_index.DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", session.new_output_path(spark, "digests"), buckets)


def word_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded through a lexicon of their frequent words and decoded again."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizers)
    encoded = word_transducer.encode_documents(common.read_table(spark, tables_dir, "documents"), tokenizer)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
