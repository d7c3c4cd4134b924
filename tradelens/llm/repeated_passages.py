"""Removal of passages that repeat earlier text, within or across documents.

A window of words can only be repeated if the shorter windows inside it are.
The search therefore starts with short windows and keeps the stretches of text
whose short windows occur more than once; there it looks at windows of twice
the length, and so on up to the full one. Below the full length each window is
represented by the smallest-hashed shorter window inside it, which is the same
one wherever the window occurs, so that few of them need counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.batches import portions
from tradelens.llm.storage import release, stored
from tradelens.llm.word_hashes import hash_windows, hash_words, sliding_minimum

SHORTEST = 5
_PLACE_BITS = np.uint64(2**20 - 1)

ToWords = Callable[[bytes], np.ndarray]


def _stored_words(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.uint64)


def representatives(words: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest-hashed run of `length` words inside each window of `window`
    words: its hash, and how many windows in a row it stands for."""
    if len(words) < window:
        return np.array([], np.uint64), np.array([], np.int64)
    hashes = hash_windows(words, length)
    # The last bits give way to the place, from which the window is never far.
    places = np.arange(len(hashes), dtype=np.uint64)
    smallest = sliding_minimum((hashes & ~_PLACE_BITS) | (places & _PLACE_BITS), window - length + 1)
    first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    starts = first.astype(np.uint64)
    places = (starts + ((smallest[first] - starts) & _PLACE_BITS)).astype(np.int64)
    return hashes[places], np.diff(np.append(first, len(smallest)))


def stretches(starts: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """The ranges of words that windows with consecutive starts cover."""
    if len(starts):
        breaks = np.flatnonzero(np.diff(starts) > 1)
        firsts, lasts = np.append(0, breaks + 1), np.append(breaks, len(starts) - 1)
        yield from zip(starts[firsts].tolist(), (starts[lasts] + window).tolist())


def _narrow(runs: DataFrame, to_words: ToWords, length: int, window: int) -> DataFrame:
    """The stretches of `runs` (key, first, content) in which every window has
    a representative of `length` words that occurs more than once."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            keys, hashes = [], []
            for row, content in enumerate(batch.column("content")):
                values, _ = representatives(to_words(content.as_py()), length, window)
                hashes.append(values.view(np.int64))
                keys.append(np.full(len(values), row))
            keys = batch.column("key").take(pa.array(np.concatenate(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes)), keys], ["hash", "key"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows, firsts, contents = [], [], []
            for row in range(batch.num_rows):
                words = to_words(batch.column("content")[row].as_py())
                repeated = batch.column("repeated")[row].values.to_numpy().view(np.uint64)
                values, windows = representatives(words, length, window)
                starts = np.flatnonzero(np.repeat(np.isin(values, repeated), windows))
                for begin, end in stretches(starts, window):
                    rows.append(row)
                    firsts.append(batch.column("first")[row].as_py() + begin)
                    contents.append(words[begin:end].tobytes())
            keys = batch.column("key").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(firsts, pa.int64()), pa.array(contents, pa.binary())], ["key", "first", "content"]
            )

    key_field = runs.schema["key"]
    sampled = stored(
        runs.select("key", "content").mapInArrow(sample, T.StructType([T.StructField("hash", T.LongType()), key_field])),
        "window-samples",
    )
    # As a table of its own, so that Spark can split the rows of a very common hash
    # over several tasks in the join.
    repeated = stored(
        sampled.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"), "repeated-hashes"
    )
    by_key = sampled.join(repeated, "hash").groupBy("key").agg(F.collect_set("hash").alias("repeated"))
    kept = runs.join(by_key, "key").select("key", "first", "content", "repeated").mapInArrow(keep, runs.schema)
    kept = stored(kept, "repeated-stretches")
    release(sampled)
    release(repeated)
    return kept


def _later_windows(runs: DataFrame, window: int) -> DataFrame:
    """(key, starts) of the windows whose words also start earlier, written down."""

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            # All runs of the portion are hashed as one; windows that reach from
            # one run into the next don't count.
            contents = batch.column("content")
            lengths = pc.binary_length(contents).to_numpy().astype(np.int64) // 8
            hashes = hash_windows(_stored_words(b"".join(contents.to_pylist())), window).view(np.int64)
            begins = np.cumsum(lengths) - lengths
            row = np.repeat(np.arange(len(lengths)), lengths)[: len(hashes)]
            offset = np.arange(len(hashes)) - begins[row]
            whole = offset + window <= lengths[row]
            starts = (offset + batch.column("first").to_numpy()[row])[whole]
            keys = batch.column("key").take(pa.array(row[whole]))
            columns = [pa.array(hashes[whole]), keys, pa.array(starts.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "key", "start"])

    schema = T.StructType(
        [T.StructField("hash", T.LongType()), runs.schema["key"], T.StructField("start", T.IntegerType())]
    )
    windows = runs.mapInArrow(list_windows, schema)
    place = F.struct("key", "start")
    first = windows.groupBy("hash").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    repeated = stored(first.filter("earliest < latest").select("hash", "earliest"), "repeated-windows")
    later = windows.join(repeated, "hash").filter(place > F.col("earliest"))
    starts = stored(later.groupBy("key").agg(F.collect_list("start").alias("starts")), "later-windows")
    release(repeated)
    return starts


def _without_windows(docs: DataFrame, window: int) -> DataFrame:
    """(key, n_words, n_removed, kept) from texts and the `starts` to remove."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column("content"), batch.column("starts")):
                words = text.as_py().split()
                covered = np.zeros(len(words) + 1, np.int32)
                if starts.is_valid:
                    begin = np.unique(starts.values.to_numpy())
                    begin = begin[begin + window <= len(words)]
                    covered[begin] += 1
                    covered[begin + window] -= 1
                gone = np.cumsum(covered[:-1]) > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(word for word, out in zip(words, gone.tolist()) if not out))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["key", "n_words", "n_removed", "kept"],
            )

    schema = T.StructType(
        [
            docs.schema["key"],
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept", T.StringType()),
        ]
    )
    return docs.select("key", "content", "starts").mapInArrow(cut, schema)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_words, n_removed, kept) for each row of `docs`.

    Words are divided by ASCII white space. A word goes if any window of
    `window` words around it also starts earlier: in a document with a smaller
    key, or further up in the same one. `kept` is the rest, joined by spaces.
    Null texts have no words. Rows that share a key are documents of their own, in
    any order; rows without one lose nothing, and nothing repeats them. Other
    columns are left out.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    source = docs.select(F.col(key).alias("key"), content.alias("content"))
    runs = source.filter("key is not null")
    shared = not runs.groupBy("key").count().filter("count > 1").isEmpty()
    if shared:
        # Numbers tell the rows apart. They are written down, as Spark may number
        # the rows anew at each reading.
        row = F.when(F.col("key").isNotNull(), F.struct("key", F.monotonically_increasing_id().alias("row")))
        source = stored(source.select(row.alias("key"), "content"), "numbered-documents")
        runs = source.filter("key is not null")
    runs = runs.select("key", F.lit(0).cast("long").alias("first"), "content")
    length = min(SHORTEST, window)
    runs = _narrow(runs, hash_words, length, window)
    while 2 * length < window:
        length *= 2
        longer, runs = runs, _narrow(runs, _stored_words, length, window)
        release(longer)
    later = _later_windows(runs, window)
    release(runs)
    cut = _without_windows(source.join(later, "key", "left"), window)
    return cut.withColumn("key", F.col("key.key") if shared else F.col("key")).withColumnRenamed("key", key)
