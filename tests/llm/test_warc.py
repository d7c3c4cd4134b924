import gzip
import hashlib

import pytest

from tradelens.llm import warc


def test_pages_survive_the_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 700)
    long = "<p>é漢字</p>\r\n\r\n" * 30
    pages = [(5, "http://a/ b\n", long), (3, None, long), (9, "http://c/?q=1#x", long), (4, "u", "short"), (7, "u", "short")]
    pages += [(8, "u", None), (1, "u", ""), (2, "u", "x" * 300_000), (2, "u", "x" * 300_000)]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, payload int")
    warc.write_archives(df, f"{scratch_dir}/warc")
    rows = warc.read_archives(spark, f"{scratch_dir}/warc").collect()
    assert sorted(r.page_id for r in rows) == sorted(p[0] for p in pages)
    html = {page: (text or "").encode() for page, _, text in pages}
    for r in rows:
        content = html[r.page_id]
        assert r.intact and (r.payload_bytes, r.payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
        revisit = r.page_id in (5, 9)
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert r.payload == (None if revisit else content)


def test_pages_without_an_id_are_kept_in_full(spark, scratch_dir):
    text = "<p>same</p>" * 20
    pages = [(None, None, text), (None, "u", text), (2, "u", text), (6, "u", text), (None, None, None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    rows = warc.read_archives(spark, f"{scratch_dir}/warc").collect()
    found = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, len(r.payload or b"")) for r in rows)
    full = len(text)
    assert found == [(0, "response", 0, 0), (0, "response", 0, full), (0, "response", 0, full), (2, "response", 0, full), (6, "revisit", 2, 0)]


def test_any_gzip_reader_opens_an_archive(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a", "hello")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/warc")
    (archive,) = spark.read.format("binaryFile").load(f"{scratch_dir}/warc").collect()
    assert gzip.decompress(archive.content).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_damaged_records_are_found():
    digest = hashlib.sha256(b"right").hexdigest()
    wrong = warc.make_record(1, None, b"wrong", digest, None, "1970-01-01T00:00:00Z")
    assert [r["intact"] for r in warc.read_records(wrong)] == [False]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(wrong[:-9]))


def test_no_pages(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/warc")
    assert warc.read_archives(spark, f"{scratch_dir}/warc").count() == 0
