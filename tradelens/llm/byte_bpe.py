"""Byte-level BPE: texts to token ids and back.

A text is first split into pre-tokens by a pattern, and each pre-token is
merged on its own. The pattern never looks back, so two splits of a text that
share one boundary agree from there on. Long texts therefore become
overlapping chunks that separate tasks pre-tokenise; neighbours are stitched at
the first boundary their overlap shares, and the pieces between stitches are
encoded in parallel. Decoding concatenates the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.batches import portions

# How the vocabulary's texts were split before merging: contractions, words,
# numbers and symbols with an optional space before them, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _encode_pieces(df: DataFrame, ranks_file: str) -> DataFrame:
    """`df` with its column `text` replaced by the ids of that text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        coder = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens={}
        )
        for batch in portions(batches):
            at = batch.schema.get_field_index("text")
            ids = [coder.encode_to_numpy(text, disallowed_special=()) for text in batch.column(at).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
            yield _with_column(batch.remove_column(at), "ids", column)

    kept = [field for field in df.schema if field.name != "text"]
    schema = T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return df.select(*[field.name for field in kept], "text").mapInArrow(encode, schema)


def _chunks(df: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Rows (row, key, begin, text): overlapping chunks of each text.

    An overlap is extended to the next white space that follows other text,
    which is a boundary in any split, so each overlap holds a shared boundary.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        resynchronising = re.compile(r"\S[ \t\r\n]")
        for batch in batches:
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = batch.slice(row, 1).select(["row", "key"])
                begin, end = 0, 0
                while end < len(text):
                    found = resynchronising.search(text, begin + chunk)
                    end = max(found.end(), begin + chunk + overlap) if found else len(text)
                    piece = _with_column(own, "begin", pa.array([begin], pa.int64()))
                    yield _with_column(piece, "text", pa.array([text[begin:end]], pa.string()))
                    begin += chunk

    schema = T.StructType(
        [*df.select("row", "key").schema, T.StructField("begin", T.LongType()), T.StructField("text", T.StringType())]
    )
    return df.select("row", "key", "text").mapInArrow(cut, schema)


def _with_boundaries(chunks: DataFrame, chunk: int) -> DataFrame:
    """`chunks` with the pre-token boundaries (places in the whole text) in the
    overlap at each end. Only those after a character other than white space
    count: there a piece that ends splits as it does inside the text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        pattern = regex.compile(SPLIT_PATTERN)
        for batch in portions(batches, 8):
            heads, tails = [], []
            for text, begin in zip(batch.column("text").to_pylist(), batch.column("begin").to_pylist()):
                starts = [m.start() for m in pattern.finditer(text)]
                starts = [at for at in starts if at and not text[at - 1].isspace()]
                overlap = max(len(text) - chunk, 0)
                # The left neighbour's overlap can reach further into this chunk
                # than this chunk's own, so all boundaries are offered.
                heads.append([at + begin for at in starts])
                tails.append([at + begin for at in starts if at > chunk] if overlap else [])
            batch = _with_column(batch, "heads", pa.array(heads, pa.list_(pa.int64())))
            yield _with_column(batch, "tails", pa.array(tails, pa.list_(pa.int64())))

    places = T.ArrayType(T.LongType())
    schema = T.StructType([*chunks.schema, T.StructField("heads", places), T.StructField("tails", places)])
    return chunks.mapInArrow(split, schema)


def _encode_long(df: DataFrame, ranks_file: str, chunk: int, overlap: int) -> DataFrame:
    rows = df.withColumn("row", F.monotonically_increasing_id())
    spread = _chunks(rows, chunk, overlap).repartition("row", "begin")
    by_text = Window.partitionBy("row").orderBy("begin")
    earlier = by_text.rowsBetween(Window.unboundedPreceding, -1)
    stitched = (
        _with_boundaries(spread, chunk)
        .withColumn("until", F.array_min(F.array_intersect("tails", F.lead("heads").over(by_text))))
        .withColumn("since", F.coalesce(F.max("until").over(earlier), F.lit(0)))
    )
    length = F.greatest(F.coalesce(F.col("until") - F.col("since"), F.length("text")), F.lit(0))
    piece = F.col("text").substr((F.col("since") - F.col("begin") + 1).cast("int"), length.cast("int"))
    pieces = stitched.select("row", "key", "begin", piece.alias("text")).repartition("row", "begin")
    ordered = F.array_sort(F.collect_list(F.struct("begin", "ids")))
    return (
        _encode_pieces(pieces, ranks_file)
        .groupBy("row")
        .agg(F.first("key").alias("key"), F.flatten(ordered.getField("ids")).alias("ids"))
        .select("key", "ids")
    )


def encode(
    docs: DataFrame,
    ranks_file: str,
    key: str = "doc_id",
    text: str = "text",
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """(key, ids) for each row of `docs`, without special tokens.

    `ranks_file` must be readable on every machine. A null text counts as
    empty and has no ids. Repeated rows are encoded one by one; other columns
    are left out, whatever their names.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk
    short = _encode_pieces(source.filter(~is_long), ranks_file)
    long = _encode_long(source.filter(is_long), ranks_file, chunk, overlap)
    return short.unionByName(long).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks_file: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """`encoded` with `output` (binary) in place of `ids`: the tokens' bytes.

    Null ids give null. An id that the rank file lacks fails the job.
    """

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in read_ranks(ranks_file).items()}
        for batch in portions(batches):
            at = batch.schema.get_field_index(ids)
            joined = [
                b"".join(map(token_bytes.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else None
                for row in batch.column(at)
            ]
            yield _with_column(batch.remove_column(at), output, pa.array(joined, pa.binary()))

    kept = [field for field in encoded.schema if field.name != ids]
    schema = T.StructType([*kept, T.StructField(output, T.BinaryType())])
    return encoded.mapInArrow(join_bytes, schema)
