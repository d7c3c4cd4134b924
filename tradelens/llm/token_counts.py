"""Token counts of whole texts under a `tokenizers` vocabulary.

Texts of ordinary length are counted word by word. A huge text is encoded in
overlapping chunks, with the offsets of its tokens: where two neighbours
both start a token at a place that no context can move, the count passes from
one to the other. An overlap without such a place is widened, up to the end
of the text, so the count always equals that of the text encoded at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000


def _token_starts(tokenizer, text: str, begin: int, end: int) -> np.ndarray:
    """Where the tokens of text[begin:end] start, as places in the text."""
    encoded = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded.ids)) + begin


def _splice_point(text: str, left: np.ndarray, right: np.ndarray, begin: int, end: int) -> int | None:
    """The first token start in both encodings at which white space follows
    other text. No token spans such a place, whatever stands around it."""
    common = np.intersect1d(left, right)
    for at in common[(common > begin) & (common < end)].tolist():
        if text[at] in " \t\r\n" and not text[at - 1].isspace():
            return at
    return None


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of `text`, encoded `chunk` characters at a time."""
    total, begin, counted = 0, 0, 0
    current = _token_starts(tokenizer, text, 0, chunk + overlap)
    while begin + chunk + overlap < len(text):
        border, width = begin + chunk, overlap
        following = _token_starts(tokenizer, text, border, border + chunk + overlap)
        while (splice := _splice_point(text, current, following, border, border + width)) is None:
            width *= 4
            current = _token_starts(tokenizer, text, begin, border + width)
            if border + width >= len(text):
                return total + int((current >= counted).sum())
            following = _token_starts(tokenizer, text, border, border + max(chunk, width) + overlap)
        total += int(((current >= counted) & (current < splice)).sum())
        begin, counted, current = border, splice, following
    return total + int((current >= counted).sum())


class WordCounts:
    """Token counts of texts, by the words they are made of.

    No token spans the place where white space follows other text, so a text's
    count is the sum over its words, each with the white space before it. Words
    recur, and each is encoded once while it is remembered.
    """

    _WORD = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
    _OTHER_SPACE = re.compile(r"[^\S \t\r\n]")

    def __init__(self, tokenizer, remembered: int = 500_000):
        self.tokenizer = tokenizer
        self.remembered = remembered
        self.counts: dict[str, int] = {}

    def count(self, text: str) -> int:
        # Next to other kinds of white space a token can span such a place.
        words = [text] if self._OTHER_SPACE.search(text) else self._WORD.findall(text)
        new = list({word for word in words if word not in self.counts})
        if len(self.counts) + len(new) > self.remembered:
            self.counts.clear()
            new = list(set(words))
        self.counts.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return sum(map(self.counts.__getitem__, words))


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) for each row of `docs`.

    `tokenizer_file` is a `tokenizers` JSON file that every machine can open;
    its vocabulary must be byte-level, as chunks are cut at white space.
    Special strings inside a text count as the library has them by default;
    none are added. A null text counts as empty, with 0 tokens. Repeated rows
    are counted one by one, and other columns are left out.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        words = WordCounts(tokenizer)
        for batch in batches:
            counts = [
                words.count(text) if len(text) <= CHUNK_CHARS else count_in_chunks(tokenizer, text)
                for text in batch.column("text").to_pylist()
            ]
            sizes = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), sizes, pa.array(counts, pa.int64())], ["key", "n_bytes", "n_tokens"]
            )

    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )
    return source.mapInArrow(count, schema).withColumnRenamed("key", key)
