"""Release archives that were downloaded into a table, a row for each file with
its path and its bytes.

The archive's directory is read in the task that holds its row, which passes on
the compressed bytes of each member. Members are then unpacked side by side, each
in a task of its own, so no ZIP is read twice and none reaches the driver.
"""

from __future__ import annotations

import io
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.config import LANDED_LINES_SCHEMA
from tradelens.sources.archives import numbered_lines
from tradelens.sources.releases import RunError

# Functions that run on executors travel with the tasks, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBERS = "archive string, member string, method int, checksum long, packed binary"
_LOCAL_HEADER_BYTES = 30
_INFLATED_AT_ONCE = 1 << 20


def _directly_in(folder: str) -> Column:
    path, start = F.col("path"), folder.rstrip("/") + "/"
    return path.startswith(start) & ~F.substring(path, len(start) + 1, 1 << 20).contains("/")


def find_archive(files: DataFrame, folder: str) -> str:
    """The path of the one ZIP directly in `folder`; none or several is an error."""
    found = files.where(_directly_in(folder) & F.col("path").endswith(".zip")).select("path").collect()
    if len(found) != 1:
        raise RunError(f"expected exactly one archive in {folder}, found {len(found)}")
    return found[0]["path"]


def packed_members(content: bytes) -> Iterator[tuple[str, int, int, memoryview]]:
    """(name, method, checksum, compressed bytes) of each top-level CSV member."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.infolist():
            if "/" in member.filename or not member.filename.endswith(".csv"):
                continue
            # The lengths of a name and of what follows it close its local header.
            header = content[member.header_offset : member.header_offset + _LOCAL_HEADER_BYTES]
            start = member.header_offset + _LOCAL_HEADER_BYTES + sum(struct.unpack("<HH", header[-4:]))
            packed = memoryview(content)[start : start + member.compress_size]
            yield member.filename, member.compress_type, member.CRC, packed


def unpacked(packed: bytes, method: int, checksum: int) -> Iterator[bytes]:
    """A member's bytes, piece by piece. Damage shows at the latest at the end."""
    if method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        raise zipfile.BadZipFile(f"compression method {method} is not supported")
    inflate = zlib.decompressobj(-zlib.MAX_WBITS) if method == zipfile.ZIP_DEFLATED else None
    actual, rest = 0, packed
    while rest:
        if inflate:
            piece, rest = inflate.decompress(rest, _INFLATED_AT_ONCE), inflate.unconsumed_tail
        else:
            piece, rest = rest[:_INFLATED_AT_ONCE], rest[_INFLATED_AT_ONCE:]
        actual = zlib.crc32(piece, actual)
        yield piece
    if inflate and (piece := inflate.flush()):
        actual = zlib.crc32(piece, actual)
        yield piece
    if actual != checksum or inflate and not inflate.eof:
        raise zipfile.BadZipFile("a member is damaged")


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            for name, method, checksum, packed in packed_members(content.as_py()):
                row = [[path], [name], pa.array([method], pa.int32()), [checksum], pa.array([packed], pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["archive", "member", "method", "checksum", "packed"])


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for member in batch.to_pylist():
            pieces = unpacked(member["packed"], member["method"], member["checksum"])
            for numbers, lines in numbered_lines(pieces):
                names = [[member[name]] * len(lines) for name in ("archive", "member")]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, names), pa.array(numbers, pa.int64()), pa.array(lines, pa.string())],
                    ["archive", "member", "line_no", "line"],
                )


def unpack_archive(files: DataFrame, archive: str, dest: str) -> DataFrame:
    """Write the lines of the archive's top-level CSV members to the new folder
    `dest` as landed lines, and return them.

    A damaged or cut-short archive, or one without such members, is an error.
    """
    spark = files.sparkSession
    packed = files.where(F.col("path") == archive).select("path", "content").mapInArrow(_list_members, _MEMBERS)
    try:
        names = [row["member"] for row in packed.select("member").collect()]
        if not names:
            raise RunError(f"archive {archive} holds no top-level CSV member")
        spread = packed.repartition(len(names), "member")
        lines = spread.mapInArrow(_read_members, "archive string, member string, line_no long, line string")
        lines.withColumn("landed_at", F.current_timestamp()).write.parquet(dest)
    except PythonException as exc:
        raise RunError(f"archive {archive} cannot be read") from exc
    return spark.read.schema(LANDED_LINES_SCHEMA).parquet(dest)
