"""A content-addressed web archive: WARC records whose payloads are stored once.

An archive is a folder with two Parquet tables. ``payloads`` holds each distinct payload under its SHA-256;
``headers`` holds, for every record, the exact bytes before its payload. Records are rebuilt by joining the
two, and a payload's digest is checked as it is read. Equal payloads also become ``revisit`` records, as the
WARC standard has them, so an export to WARC files stores them once as well.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass import session
from hourglass.llm import common

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, upper case: each 10 hex digits are 40 bits and make 8 base-32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    """A record's name, which depends on the page's id alone so that revisits can refer to it."""
    return F.regexp_replace(F.md5(F.concat(F.lit("page "), page_id.cast("string")).cast("binary")),
                            "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def field(name: str, value: Column) -> Column:
    """``name: value`` and a line end, or nothing where the value is null; line breaks in values are dropped."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\r\n]", ""), F.lit(CRLF)), F.lit(""))


def header(captured_at: str) -> Column:
    """The bytes before a record's payload, from ``page_id, url, payload_sha1, payload_bytes, response_id``."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    field("Content-Length", F.col("payload_bytes")), F.lit(CRLF))
    revisit = F.col("response_id").isNotNull()
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.coalesce(record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        field("WARC-Date", F.lit(captured_at)), field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_sha1")),
        field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)), field("WARC-Refers-To", record_id(F.col("response_id"))),
        field("Page-ID", F.col("page_id")), field("Refers-To-Page-ID", F.col("response_id")),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}"),
        field("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))), F.lit(CRLF), http)


def write_archive(pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> None:
    """Writes one record per row of ``pages`` into a new archive at ``path``.

    Of records with equal payloads, the one with the smallest id is the response and the others revisit it;
    payloads under ``min_revisit_bytes`` are always responses. A null payload is archived as an empty one. A
    null url leaves its field out; a row without an id is always a response. An empty table makes an empty
    archive. Other columns are ignored.
    """
    common.text_session(pages.sparkSession)
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"),
                        F.encode(F.coalesce(pages[payload_col], F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    (rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(os.path.join(path, "payloads")))
    records = session.cut(rows.select("page_id", "url", "digest", base32_sha1(F.col("payload")).alias("payload_sha1"),
                                      F.octet_length("payload").cast("long").alias("payload_bytes")))
    groups = session.cut(records.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")))
    records = common.join_groups(records, groups, "digest", "copies").withColumn(
        "response_id", F.when((F.col("payload_bytes") >= min_revisit_bytes) & (F.col("page_id") != F.col("first_id")), F.col("first_id")))
    records.select("digest", header(captured_at).alias("header")).write.parquet(os.path.join(path, "headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuilds every record: ``page_id, record_type, refers_to, payload_bytes, payload_digest, header, payload``.

    Revisits get their payload back through its digest. A payload that no longer matches its digest fails the
    job. Columns that aren't used aren't read or shuffled, so listing an archive leaves payloads where they are.
    """
    stored = spark.read.parquet(os.path.join(path, "payloads"))
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    stored = stored.select(F.when(intact, F.col("digest")).otherwise(F.raise_error(F.lit("a payload doesn't match its digest"))).alias("digest"),
                           F.octet_length("payload").cast("long").alias("payload_bytes"),
                           base32_sha1(F.col("payload")).alias("payload_digest"), "payload")

    def value(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))

    heads = spark.read.parquet(os.path.join(path, "headers")).select(
        "digest", "header", value("Page-ID").cast("long").alias("page_id"), value("WARC-Type").alias("record_type"),
        value("Refers-To-Page-ID").cast("long").alias("refers_to"))
    return heads.join(stored, "digest").drop("digest")


def export_warc_files(spark: SparkSession, path: str, out: str) -> None:
    """Writes an archive as gzipped WARC files into the new folder ``out``, revisits without their payload."""
    records = read_archive(spark, path).select(F.concat("header", F.when(
        F.col("record_type") == "revisit", "").otherwise(F.decode("payload", "utf-8"))).alias("value"))
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(out)
