"""Benchmark items that occur in training documents.

The benchmark's windows of consecutive words are searched in every document
with the Wu-Manber multi-pattern method, words taking the place of characters.
A table of two-word blocks says how far the search may move on when the block
it looks at does not end a window; where one might end, the windows that end in
this block are compared with the document word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.batches import portions
from tradelens.llm.storage import release, stored

WINDOW_WORDS = 13
# Words of benchmark text that one pass over the documents searches for. Their
# tables take some hundred MB per task; a longer benchmark takes more passes.
WORDS_PER_PASS = 500_000

# A-Z become a-z; other ASCII characters than letters and digits separate words.
_FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte > 127 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32
    for byte in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class PatternTable:
    """Patterns of one length, as block shifts and suffix buckets."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list[int]]):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[list[bytes], list[int]]]] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, length), length - end)
            self.buckets[pattern[-self.block :]].append((list(pattern), items))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """(first word, items) of each pattern that occurs in `words`."""
        length, block, shift = self.length, self.block, self.shift.get
        farthest = length - block + 1
        end = length
        while end <= len(words):
            suffix = tuple(words[end - block : end])
            if step := shift(suffix, farthest):
                end += step
                continue
            for pattern, items in self.buckets[suffix]:
                if words[end - length : end] == pattern:
                    yield end - length, items
            end += 1


def pattern_tables(texts: list[bytes], window: int = WINDOW_WORDS) -> list[PatternTable]:
    """Tables of all windows of `texts`, one table for each window length.

    A text shorter than a window is searched whole; one without words never
    occurs. The patterns name their texts by place in the list.
    """
    by_length: dict[int, dict[tuple[bytes, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
    for item, text in enumerate(texts):
        words = words_of(text)
        length = min(window, len(words))
        if length:
            for pattern in {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}:
                by_length[length][pattern].append(item)
    return [PatternTable(length, patterns) for length, patterns in by_length.items()]


def find_occurrences(text: bytes, tables: list[PatternTable]) -> tuple[int, list[tuple[int, int]], list[int]]:
    """Words in `text`, the merged ranges of words hit, and the items found."""
    words = words_of(text)
    ranges, items = [], set()
    for table in tables:
        for first, found in table.search(words):
            ranges.append((first, first + table.length))
            items.update(found)
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return len(words), merged, sorted(items)


def _passes(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in lists of at most WORDS_PER_PASS words, or of
    one item, read one after the other."""
    held, size = [], 0
    rows = benchmark.select(F.col(item).cast("string"), F.encode(F.col(text), "UTF-8")).dropna()
    for name, content in rows.toLocalIterator():
        words = len(words_of(bytes(content)))
        if held and size + words > WORDS_PER_PASS:
            yield held
            held, size = [], 0
        held.append((name, bytes(content)))
        size += words
    yield held


def _search_pass(docs: DataFrame, items: list[tuple[str, bytes]], window: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pattern_tables([content for _, content in items], window)
        for batch in portions(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            n_words, hits, found = zip(*(find_occurrences(t, tables) for t in texts))
            names = [sorted({items[i][0] for i in f}) for f in found]
            span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(n_words, pa.int64()),
                    pa.array([[{"first": a, "last": b} for a, b in h] for h in hits], pa.list_(span)),
                    pa.array(names, pa.list_(pa.string())),
                ],
                ["key", "n_words", "hits", "items"],
            )

    span = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
    schema = T.StructType(
        [
            docs.schema["key"],
            T.StructField("n_words", T.LongType()),
            T.StructField("hits", T.ArrayType(span)),
            T.StructField("items", T.ArrayType(T.StringType())),
        ]
    )
    return docs.mapInArrow(search, schema)


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(key, n_words, n_hit, items) for each row of `docs`.

    `n_hit` counts the document's words inside any occurrence of a window, and
    `items` lists the benchmark items (as text, sorted, each once) with such a
    window. Null texts have no words; benchmark rows without a text or an id
    are never found. Rows that share a key, or lack one, are searched one by one.
    Other columns are left out.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    passes = _passes(benchmark, item, item_text)
    items, further = next(passes), next(passes, None)
    if further is None:
        hits = _search_pass(source, items, window)
    else:
        # The passes are joined by row. Rows are numbered once, as Spark may split
        # the files differently, and so number them anew, at each reading.
        row = F.struct(F.monotonically_increasing_id().alias("row"), "key")
        numbered = stored(source.select(row.alias("key"), "text"), "numbered-documents")
        # Each pass is written at once, so that the driver lets go of its items.
        each = [stored(_search_pass(numbered, part, window), "benchmark-hits") for part in chain([items, further], passes)]
        release(numbered)
        hits = reduce(DataFrame.unionByName, each).groupBy("key").agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        ).withColumn("key", F.col("key.key"))
    # Ranges of one pass are apart; those of several may overlap, so the words
    # that a range adds to the ones before it are counted.
    counted = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, hit: F.struct(
            (seen["n"] + F.greatest(hit["last"] - F.greatest(hit["first"], seen["end"]), F.lit(0))).alias("n"),
            F.greatest(hit["last"], seen["end"]).alias("end"),
        ),
        lambda seen: seen["n"],
    )
    return hits.select(F.col("key").alias(key), "n_words", counted.alias("n_hit"), "items")
