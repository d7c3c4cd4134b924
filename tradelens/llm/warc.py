"""Web pages to WARC archives and back.

An archive is a file of gzip members, one per record, so a record can be read
without what comes before it. Pages whose payload an earlier record holds
become revisit records that name it. The reader goes through an archive member
by member, inflates piecewise, frames each record by its Content-Length and
compares its payload with the digest in its header.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 8 * 1024 * 1024
_READ_BYTES = 64 * 1024
_BATCH_ROWS = 500
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Written after each archive in place of a line end: a gzip member without content.
_END_MEMBER = gzip.compress(b"", mtime=0)


def _member(fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields)
    content = head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
    return gzip.compress(content, compresslevel=6, mtime=0)


def make_record(
    page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str
) -> bytes:
    """The gzip member of one page's record."""
    name = "urn:page:" if page is None else f"urn:page:{page}"
    uri = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else name
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{name}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        return _member(fields, head + payload)
    return _member(
        [*fields, ("WARC-Profile", _REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")], head
    )


def _with_originals(pages: DataFrame) -> DataFrame:
    """`pages` with `refers_to`: the smallest page id with the same payload, on
    every other page that has it. Short payloads are never referred to."""
    light = pages.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page", "digest")
    first = light.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = light.join(first.drop("n"), "digest").filter("page > refers_to").distinct()
    return pages.join(revisits, ["page", "digest"], "left")


def write_archives(
    pages: DataFrame,
    folder: str,
    page: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for each row of `pages` into archives under `folder`.

    The payload is the HTML in UTF-8, empty where it is null; a null address
    becomes one made of the page's id. Rows without a page id are written in full
    under an empty one, and no revisit names them. Rows that repeat a page are
    written again, as they are. Other columns are left out.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    source = pages.select(F.col(page).cast("long").alias("page"), F.col(url).alias("url"), payload.alias("payload"))
    source = source.withColumn("digest", F.sha2("payload", 256))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for row in range(batch.num_rows):
                number, url, payload, digest, refers_to = (
                    batch.column(c)[row].as_py() for c in ("page", "url", "payload", "digest", "refers_to")
                )
                held.append(make_record(number, url, payload, digest, refers_to, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], ["archive"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], ["archive"])

    archives = _with_originals(source).mapInArrow(build, "archive binary")
    # Spark's text writer puts the bytes into the store as they are, one archive per file.
    (
        archives.select(F.col("archive").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", _END_MEMBER.decode("ISO-8859-1"))
        .text(folder)
    )


def _members(archive: bytes) -> Iterator[bytes]:
    """The inflated content of each gzip member, in order."""
    view, at = memoryview(archive), 0
    while at < len(view):
        inflate, content = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            piece = view[at : at + _READ_BYTES]
            if not piece:
                raise ValueError("the archive ends inside a record")
            content.append(inflate.decompress(piece))
            at += len(piece) - len(inflate.unused_data)
        yield b"".join(content)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive: header fields by lower-case name under
    `fields`, the `payload`, and whether it is `intact`."""
    for content in _members(archive):
        if not content:
            continue
        head, _, rest = content.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block, end = rest[:length], rest[length:]
        if len(block) < length or end != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} doesn't match its length")
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
        length = int(_fields(http).get("content-length", len(payload)))
        held = fields["warc-type"] != "revisit"
        intact = not held or (len(payload) == length and kind == "sha256" and hashlib.sha256(payload).hexdigest() == digest)
        yield {"fields": fields, "payload": payload if held else None, "bytes": length, "digest": digest, "intact": intact}


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives under `folder`.

    (page_id, url, record_type, payload, payload_bytes, payload_digest,
    refers_to, intact). A revisit has the size and digest of the payload it
    refers to, and no payload. `intact` is false where a payload differs from
    its digest. An archive that ends inside a record fails the job.
    """
    schema = T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("record_type", T.StringType()),
            T.StructField("payload", T.BinaryType()),
            T.StructField("payload_bytes", T.LongType()),
            T.StructField("payload_digest", T.StringType()),
            T.StructField("refers_to", T.LongType()),
            T.StructField("intact", T.BooleanType()),
        ]
    )
    kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    arrow = pa.schema(list(zip(schema.names, kinds)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in read_records(content.as_py()):
                    fields = record["fields"]
                    rows.append(
                        {
                            "page_id": _page_of(fields["warc-record-id"]),
                            "url": fields.get("warc-target-uri"),
                            "record_type": fields["warc-type"],
                            "payload": record["payload"],
                            "payload_bytes": record["bytes"],
                            "payload_digest": record["digest"],
                            "refers_to": _page_of(fields.get("warc-refers-to")),
                            "intact": record["intact"],
                        }
                    )
                    if len(rows) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, schema)
