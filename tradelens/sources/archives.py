"""Landing release archives: ZIP files of CSV members in shared storage.

The archive's central directory is read once on the driver to list its
members (names and sizes only). Each member is then streamed out by a task
of its own through `mapInPandas`, so extraction is spread over the executors
and no member passes through the driver. Members are written as landed lines
(archive, member, line_no, line, landed_at), the same shape the landing area
uses, into a folder of their own revision and release.
"""

from __future__ import annotations

import sys

import datetime as dt
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.config import LANDED_LINES_SCHEMA
from tradelens.sources.releases import RunError

# Functions that run on executors travel with the tasks, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBER_SCHEMA = T.StructType(
    [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType())]
)
# Lines are emitted in batches of this many rows per pandas frame.
_LINES_PER_BATCH = 50_000


def _open(path: str):
    """A seekable binary handle on `path`, local or any Arrow file system."""
    if "://" not in path:
        return open(path, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _list_archives(folder: str) -> list[str]:
    if "://" not in folder:
        import glob
        import os

        return sorted(glob.glob(os.path.join(folder, "*.zip")))
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(folder)
    infos = filesystem.get_file_info(fs.FileSelector(inner))
    scheme = folder.split("://", 1)[0]
    return sorted(f"{scheme}://{i.path}" for i in infos if i.path.endswith(".zip"))


def find_archive(folder: str) -> str:
    """The one ZIP in `folder`; none or several is an error."""
    found = _list_archives(folder)
    if len(found) != 1:
        raise RunError(f"expected exactly one archive in {folder}, found {len(found)}")
    return found[0]


def archive_csv_members(archive: str) -> list[str]:
    """Top-level `.csv` members of the archive; a damaged archive is an error."""
    try:
        with _open(archive) as handle, zipfile.ZipFile(handle) as zf:
            names = [i.filename for i in zf.infolist() if not i.is_dir()]
    except (zipfile.BadZipFile, OSError, EOFError) as exc:
        raise RunError(f"archive {archive} cannot be read: {exc}") from exc
    members = [n for n in names if "/" not in n and n.endswith(".csv")]
    if not members:
        raise RunError(f"archive {archive} holds no top-level CSV member")
    return members


def numbered_lines(pieces: Iterable[bytes]) -> Iterator[tuple[list[int], list[str]]]:
    """Line numbers, from 1, and lines of a UTF-8 text that comes in pieces, in
    batches. Lines end in LF or CRLF; a CR elsewhere is part of its line."""
    numbers, lines, rest, last = [], [], [], 0
    for piece in chain(pieces, [None]):
        if piece is None:
            ended = [b"".join(rest)] if any(rest) else []
        else:
            *ended, tail = piece.split(b"\n")
            if ended:
                ended[0] = b"".join([*rest, ended[0]])
                rest = []
            rest.append(tail)
        for line in ended:
            last += 1
            numbers.append(last)
            lines.append(line.removesuffix(b"\r").decode())
            if len(lines) >= _LINES_PER_BATCH:
                yield numbers, lines
                numbers, lines = [], []
    if lines:
        yield numbers, lines


def _stream_members(landed_at: dt.datetime):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, member in zip(batch["archive"], batch["member"]):
                with _open(archive) as handle, zipfile.ZipFile(handle) as zf, zf.open(member) as raw:
                    for numbers, lines in numbered_lines(iter(lambda: raw.read(1 << 20), b"")):
                        yield _frame(archive, member, numbers, lines, landed_at)

    return extract


def _frame(archive: str, member: str, numbers: list[int], lines: list[str], landed_at: dt.datetime) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "archive": archive,
            "member": member,
            "line_no": numbers,
            "line": lines,
            "landed_at": pd.Timestamp(landed_at),
        }
    )


def extract_archive_lines(spark: SparkSession, archive: str, landed_at: dt.datetime | None = None) -> DataFrame:
    """Landed lines of every top-level CSV member, one member per task."""
    members = archive_csv_members(archive)
    stamp = landed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    listing = spark.createDataFrame([(archive, m) for m in members], _MEMBER_SCHEMA)
    spread = listing.repartition(len(members), F.col("member"))
    return spread.mapInPandas(_stream_members(stamp), schema=LANDED_LINES_SCHEMA)


def land_zip(spark: SparkSession, folder: str, dest: str) -> DataFrame:
    """Find the folder's single archive, check it, and write its members'
    lines to the new folder `dest`. Returns the landed lines."""
    archive = find_archive(folder)
    extract_archive_lines(spark, archive).write.parquet(dest)
    return spark.read.schema(LANDED_LINES_SCHEMA).parquet(dest)
