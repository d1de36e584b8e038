import base64
import gzip
import hashlib
import os

from pyspark.errors import PySparkException
import pytest

from hourglass import session
from hourglass.llm import warc

PAGES = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/\r\nX: y", None), (4, "http://c/", ""), (5, "", "x" * 70_000)]
PAGES += [(k, f"http://hot/{k}", "same") for k in range(10, 200)]


def archive(spark, rows):
    path = session.new_output_path(spark, "archive")
    pages = spark.createDataFrame([(*row, "d") for row in rows], "page_id long, url string, html string, digest string")
    warc.write_archive(pages, path, captured_at="2024-07-01T00:00:00Z")
    return path


def test_records_come_back_whole(spark):
    found = {row.page_id: row for row in warc.read_archive(spark, archive(spark, PAGES)).collect()}
    first = {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row, response = found[page_id], first.setdefault(payload, page_id)
        assert row.payload == payload and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if response == page_id else ("revisit", response))
        assert row.header.endswith("\r\n\r\n") and "\r\nX: y" not in row.header


def test_payloads_are_stored_once_and_checked(spark):
    path = archive(spark, PAGES)
    payloads = spark.read.parquet(os.path.join(path, "payloads"))
    assert payloads.count() == len({html or "" for _, _, html in PAGES})
    broken = session.new_output_path(spark, "broken")
    payloads.selectExpr("digest", "cast('changed' as binary) payload").write.parquet(os.path.join(broken, "payloads"))
    spark.read.parquet(os.path.join(path, "headers")).write.parquet(os.path.join(broken, "headers"))
    with pytest.raises(PySparkException, match="doesn't match its digest"):
        warc.read_archive(spark, broken).collect()


def test_exported_records_have_the_stated_lengths(spark):
    out = session.new_output_path(spark, "warc")
    warc.export_warc_files(spark, archive(spark, PAGES), out)
    data = b"".join(gzip.open(os.path.join(out, name)).read() for name in sorted(os.listdir(out)) if name.endswith(".gz"))
    records = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(head.split(b"\r\nContent-Length: ")[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        data, records = rest[size + 4:], records + 1
    assert records == len(PAGES)


def test_missing_ids_and_empty_tables(spark):
    found = warc.read_archive(spark, archive(spark, [(None, "u", "a"), (None, "u", "a"), (7, "u", "a")])).collect()
    assert {(row.page_id, row.record_type) for row in found} == {(None, "response"), (7, "response")} and len(found) == 3
    assert warc.read_archive(spark, archive(spark, [])).count() == 0
