"""Rare spellings of a corpus's words, led back to the common ones.

Two words are near when one code point inserted, deleted or replaced turns one
into the other. Such words have their first or their last half in common, so
words are dealt out by both halves, and words that share one are compared.
Blocks of them are laid out in bits: for each position and letter, one bit for
each word that has the letter there. Going through the positions of a word,
two sets of words are carried along, those that agree so far and those with one
error so far; a letter too many shifts the positions that follow. One step on
bits settles a letter of a word for all words of a block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import release, stored

SHORTEST = 7
LEAST_OCCURRENCES = 2
# How many times as common as a word its right spelling must be.
TIMES_AS_COMMON = 10

BLOCK_WORDS = 2048
BLOCK_CHARS = 1 << 22
# Different words that a task counts before it passes their counts on.
COUNTED_AT_ONCE = 200_000

# Latin letters up to U+00FF, in UTF-8 with A-Z in lower case.
_WORD = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each run of Latin letters (A-Z, a-z, U+00C0 to
    U+00FF) occurs, with only A-Z in lower case. Null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column("text").cast(pa.binary()).to_pylist():
                counts.update(_WORD.findall(value.lower()))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    texts = docs.select(F.col(text).alias("text")).filter("text IS NOT NULL")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str], width: int) -> np.ndarray:
    """A row of `width` code points for each word, with zeros after its end."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def one_edit_apart(queries: list[str], words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in `queries`, in `words`) of the pairs where the word is the query
    with one code point replaced or inserted. All queries have `length` code
    points, and the words as many or one more."""
    asked, held = _letters(queries, length), _letters(words, length + 1)
    longer = np.packbits(held[:, length] != 0)
    exact = np.full((len(queries), len(longer)), 255, np.uint8)
    replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)
    for place in range(length):
        letters, letter = np.unique(asked[:, place], return_inverse=True)
        here = np.packbits(held[:, place] == letters[:, None], axis=1)[letter]
        one_on = np.packbits(held[:, place + 1] == letters[:, None], axis=1)[letter]
        inserted = (inserted | exact) & one_on
        replaced = replaced & here | exact & ~here
        exact &= here
    near = replaced & ~longer | (inserted | exact) & longer
    query, byte = np.nonzero(near)
    found, bit = np.nonzero(np.unpackbits(near[query, byte][:, None], axis=1))
    query, word = query[found], byte[found] * 8 + bit
    return query[word < len(words)], word[word < len(words)]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each near pair of a sorted stream of (length, half,
    part, own, word, n). Parts that are small are compared together; of a part
    that is large, its own words come first and stay, and the other words pass
    by them in blocks."""
    held: list[tuple[str, int]] = []
    asking: list[tuple[str, int]] = []
    current = None

    def compared(length: int) -> Iterator[pa.RecordBatch]:
        if not held or not asking:
            return
        query, word = one_edit_apart([w for w, _ in asking], [w for w, _ in held], length)
        pairs = [(asking[q], held[w]) for q, w in zip(query.tolist(), word.tolist())]
        pairs += [(long, short) for short, long in pairs if len(long[0]) > length]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([a[0] for a, _ in pairs], pa.string()),
                pa.array([b[0] for _, b in pairs], pa.string()),
                pa.array([b[1] for _, b in pairs], pa.int64()),
            ],
            ["word", "near", "near_n"],
        )

    for batch in batches:
        for length, half, part, own, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            most = max(1, min(BLOCK_WORDS, BLOCK_CHARS // length))
            if current and current != (length, half, part) and (current[0] != length or len(held) >= most):
                yield from compared(current[0])
                held, asking = [], []
            elif len(asking) >= 2 * most and not own:
                yield from compared(length)
                asking = []
            current = (length, half, part)
            if own:
                held.append((word, n))
            if len(word) == length:
                asking.append((word, n))
    if current:
        yield from compared(current[0])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for each word and each word near it, of different
    `words` (word, n) with two or more code points."""
    length = F.length("word")
    shorter = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("length")).filter("length > 1")
    half = F.floor(F.col("length") / 2).cast("int")
    halves = F.array(F.xxhash64(F.lit("first"), F.left("word", half)), F.xxhash64(F.lit("last"), F.right("word", half)))
    dealt = shorter.select("length", F.explode(halves).alias("half"), "word", "n")

    # Where very many words share a half, each word is held by one part of them
    # only, and asks all parts.
    full = dealt.groupBy("length", "half").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("parts")).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), parts)
    asks = F.when(F.length("word") == F.col("length"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))
    rows = dealt.join(full, ["length", "half"], "left").select(
        "length", "half", F.explode(asks).alias("part"), own.alias("own"), "word", "n"
    )
    rows = rows.withColumn("own", F.col("own") == F.col("part"))
    place = ["length", "half", "part"]
    ordered = rows.repartition(*place).sortWithinPartitions(*place, F.desc("own"))
    return ordered.mapInArrow(_compare, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of (word, form): where each word's forms end. Each step
    doubles the way that a word has gone."""
    current = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("end"))
        if onward.join(current, "root", "left_semi").isEmpty():
            return current
        further = current.join(onward, "root", "left").select("word", F.coalesce("end", "root").alias("root"))
        before, current = current, stored(further, "roots")
        release(before)


def group_spelling_variants(
    docs: DataFrame,
    text: str = "text",
    shortest: int = SHORTEST,
    least: int = LEAST_OCCURRENCES,
    times: int = TIMES_AS_COMMON,
) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each word of the corpus with at
    least `shortest` code points and `least` occurrences.

    n is how often the word occurs and n_near how many others are near it. Its
    form is the most common of those, the first in code-point order among equals,
    if it is at least `times` as common; else null. Its root is where its forms
    lead, or the word itself. Null and empty texts have no words, repeated rows
    count as often as they occur, and other columns play no part.
    """
    if shortest < 2:
        raise ValueError("words of one letter are all near each other")
    words = stored(count_words(docs, text).filter((F.length("word") >= shortest) & (F.col("n") >= least)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= times * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n"),
    )
    found = stored(found, "variants")
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
