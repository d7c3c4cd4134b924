"""Tokens of two tokenizers side by side, over the bytes they share.

A text is cut wherever a token of one tokenizer and a token of the other end at
the same byte. Such cuts are found by halves: the common end nearest to the
middle is looked up by bisection, then both sides are cut in the same way. What
has no cut inside is a group, the smallest stretch that both tokenizers spell in
whole tokens.

Neither tokenizer joins a space to the text before it, nor a letter to the
punctuation after it, so words and marks are tokenised and cut on their own, and
each is remembered for its next occurrence.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.batches import portions

REMEMBERED_WORDS = 400_000
# Different links of the documents that are scored together.
BLOCK_LINKS = 1_000_000

SPACE = "▁"
# What is tokenised on its own, in a text that starts with a space. A word goes on
# to the next space that follows other text. A space that ends a text stays with
# the last word: alone it would reach sentencepiece, which adds the first space,
# as an empty text without tokens.
_WORD = r".+?(?:(?<=\S)(?= .)|\Z)"
_LETTER, _MARK = "[0-9A-Za-zÀ-ÖØ-öø-ʯ]", r"[!-/:-@\[-`{-~]"
_PART = rf" ?{_LETTER}+(?={_MARK}|\n| .|\Z)| ?{_MARK}+(?=\n| .|\Z)|\n(?={_LETTER})|{_WORD}"
# Tokens that hold one of these don't end wherever a part does.
_ACROSS_PARTS = re.compile(rf"\S |{_LETTER}{_MARK}|(?:{_LETTER}|{_MARK})\n|\n{_LETTER}")
# A link is the id of its a token times this, plus that of its b token.
_IDS = 1 << 24
# Texts aligned at once. Their numbers go before links, in 15 bits.
_TEXTS = 256


def shared_ends(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of both tokenizers end at the same byte, as places in `a` and
    `b`. Those hold the token ends of texts laid end to end, `n_a` and `n_b` for
    each text, and both have every text's own end.

    All texts are cut in step. A part (from and to in `a`, from and to in `b`,
    number of ends tried) without a common end at the place tried tries the next
    one farther from its middle.
    """
    last_a, last_b = np.cumsum(n_a) - 1, np.cumsum(n_b) - 1
    found = [last_a]
    parts = np.array([last_a - n_a + 1, last_a, last_b - n_b + 1, last_b, np.zeros_like(last_a)])
    while parts.size:
        from_a, to_a, from_b, to_b, tried = parts = parts[:, (parts[4] < parts[1] - parts[0]) & (parts[2] < parts[3])]
        farther = (tried + 1) // 2
        at_a = (from_a + to_a) // 2 + np.where(tried % 2, -farther, farther)
        at_b = np.searchsorted(b, a[at_a])
        cut = b[at_b] == a[at_a]
        found.append(at_a[cut])
        left = np.array([from_a, at_a, from_b, at_b, np.zeros_like(tried)])[:, cut]
        right = np.array([at_a + 1, to_a, at_b + 1, to_b, np.zeros_like(tried)])[:, cut]
        parts[4] += 1
        parts = np.concatenate([left, right, parts[:, ~cut]], axis=1)
    places = np.sort(np.concatenate(found))
    return places, np.searchsorted(b, a[places])


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


def _within(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ..., with count[0] numbers, then those from first[1]."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _joined(strings: pa.Array, chosen: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The chosen strings, the first counts[0] of them joined, then the next counts[1]."""
    taken = strings.take(pa.array(chosen))
    ends = np.concatenate(([0], np.cumsum(pc.binary_length(taken).to_numpy())))
    ends = ends[np.concatenate(([0], np.cumsum(counts)))].astype(np.int64)
    return pa.Array.from_buffers(
        strings.type, len(counts), [None, pa.py_buffer(ends), taken.buffers()[2] or pa.py_buffer(b"")]
    )


class Aligned(NamedTuple):
    """A value for each text, but for `links` and `times`: the different links of
    all texts, one text after another, and how often the text has each."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    n_different: np.ndarray
    links: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns texts by a `tokenizers` file (a) and a `sentencepiece` model (b)."""

    def __init__(self, file_a: str, file_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(file_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=file_b)
        # For parts inside a word: a later normalizer_spec in the file adds to the
        # first, and this one has add_dummy_prefix = false.
        with open(file_b, "rb") as model:
            self.b_inside = SentencePieceProcessor(model_proto=model.read() + b"\x1a\x02\x18\x00")
        byte_of = {char: byte for byte, char in enumerate(_byte_chars())}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(False).items():
            self.bytes_a[i] = bytes(byte_of[char] for char in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.spelt_a, self.spelt_b = (pa.array(each, pa.large_binary()) for each in (self.bytes_a, self.bytes_b))
        self.size_a, self.size_b = (np.array([len(x) for x in each]) for each in (self.bytes_a, self.bytes_b))
        self.n_ids = max(len(self.bytes_a), len(self.bytes_b))
        self.written_ids = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)], pa.large_string())

        special = {i for i in range(len(pieces)) if self.b.is_control(i) or self.b.is_unknown(i)}
        tokens = [*self.bytes_a, *(piece for i, piece in enumerate(self.bytes_b) if i not in special)]
        across = any(_ACROSS_PARTS.search(token.decode(errors="ignore")) for token in tokens)
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.part = re.compile(_WORD if across else _PART, re.DOTALL)
        self._forget()

    def _forget(self) -> None:
        """Parts are numbered as they are looked up. For each number there are its
        counts of tokens (-1: its bytes don't come back), and where its links end
        in `links` and its groups in `written`."""
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.n_a, self.n_b, self.links = (array("q") for _ in range(3))
        self.links_end, self.written_end = array("q", [0]), array("q", [0])
        self.written = bytearray()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a, their number for each text, and the same of b. Texts have none
        if the bytes of either differ from the text's."""
        a, n_a = _flat([encoded.ids for encoded in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        led = iter(self.b.encode([text[1:] for text in texts if text[0] == " "], num_threads=1))
        inside = iter(self.b_inside.encode([text for text in texts if text[0] != " "], num_threads=1))
        b, n_b = _flat([next(led if text[0] == " " else inside) for text in texts])
        whole = pa.array(texts, pa.large_string()).cast(pa.large_binary())
        same_a = pc.equal(_joined(self.spelt_a, a, n_a), whole)
        same = pc.and_(same_a, pc.equal(_joined(self.spelt_b, b, n_b), whole)).to_numpy(zero_copy_only=False)
        return a[np.repeat(same, n_a)], n_a * same, b[np.repeat(same, n_b)], n_b * same

    def tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Ids of both for each text; None if the bytes of either differ from the text's."""
        a, n_a, b, n_b = self._encode(texts)
        for in_a, in_b in zip(np.split(a, np.cumsum(n_a)[:-1]), np.split(b, np.cumsum(n_b)[:-1])):
            yield (in_a.tolist(), in_b.tolist()) if in_a.size else None

    def _learn(self, parts: list[str]) -> None:
        a, n_a, b, n_b = self._encode(parts)
        some = n_a > 0
        last_a, last_b = shared_ends(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]), n_a[some], n_b[some])

        # Each group is written as its a tokens, then its b tokens.
        mark_a, mark_b = np.zeros_like(a), np.zeros_like(b)
        mark_a[last_a], mark_b[last_b] = 1, 2
        in_group_a, in_group_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(last_b + 1 - in_group_b, in_group_a)] = mark_a * self.n_ids + a
        written[np.arange(len(b)) + np.repeat(last_a + 1, in_group_b)] = mark_b * self.n_ids + b
        groups = _joined(self.written_ids, written, n_a + n_b)

        ends = np.cumsum(pc.binary_length(groups).to_numpy())
        self.written_end.frombytes((len(self.written) + ends).tobytes())
        self.written += groups.buffers()[2][: int(ends[-1])]
        self.n_a.frombytes(np.where(some, n_a, -1).tobytes())
        self.n_b.frombytes(n_b.tobytes())
        self.links_end.frombytes((len(self.links) + np.searchsorted(last_a, np.cumsum(n_a))).tobytes())
        self.links.frombytes((a[last_a] * _IDS + b[last_b]).tobytes())

    def _parts(self, text: str) -> list[str]:
        if not text or not self.by_word:
            return [f" {text}"] if text else []
        return self.part.findall(f" {text}")

    def align(self, texts: list[str]) -> Aligned:
        """The alignment of up to 256 texts."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        in_parts = [self._parts(text) for text in texts]
        n_parts = np.fromiter(map(len, in_parts), np.int64, len(texts))
        before = len(self.known)
        part = np.fromiter(map(self.known.__getitem__, chain.from_iterable(in_parts)), np.int64, int(n_parts.sum()))
        if len(self.known) > before:
            self._learn([*islice(reversed(self.known), len(self.known) - before)][::-1])
        text = np.repeat(np.arange(len(texts)), n_parts)
        n_a, n_b, ends, links = (np.frombuffer(x, np.int64) for x in (self.n_a, self.n_b, self.links_end, self.links))

        whole = np.ones(len(texts), bool)
        whole[text[n_a[part] < 0]] = False
        part, text, n_parts = part[whole[text]], text[whole[text]], n_parts * whole
        first = ends[part]
        n_links = ends[part + 1] - first

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values, len(texts)).astype(np.int64)

        each = np.repeat(text, n_links) * _IDS**2 + links[_within(first, n_links)]
        different, times = np.unique(each, return_counts=True)
        n_different = np.bincount(different // _IDS**2, minlength=len(texts))
        buffers = [None, pa.py_buffer(self.written_end), pa.py_buffer(self.written)]
        written = pa.Array.from_buffers(pa.large_string(), len(self.n_a), buffers)
        groups = [joined[:-1] for joined in _joined(written, part, n_parts).to_pylist()]
        return Aligned(
            summed(n_a[part]), summed(n_b[part]), summed(n_links), groups, n_different, different % _IDS**2, times
        )


def _byte_chars() -> list[str]:
    """The characters that stand for the bytes 0 to 255 in a byte-level
    vocabulary: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def align_tokens(docs: DataFrame, file_a: str, file_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, groups, block, links, times) for each row of `docs`.

    `file_a` is a byte-level `tokenizers` file and `file_b` a `sentencepiece`
    model that starts each text with a space; every machine must be able to open
    them. A space is put before the text for both. `groups` has the token ids of
    each group, written `a1,a2|b1;a3|b2,b3`. A link is the last a token and the
    last b token of a group, as one number; `times` says how often the text has
    it. Rows with the same `block` were read together.

    Texts that are null or empty, or whose bytes either tokenizer doesn't give
    back, have no tokens. Repeated rows are aligned one by one, and other columns
    are left out.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(file_a, file_b)
        block, held = TaskContext.get().partitionId() << 32, 0
        for part in portions(batches, _TEXTS):
            found = aligner.align(part.column("text").to_pylist())
            ends = pa.array(np.concatenate(([0], np.cumsum(found.n_different))), pa.int32())
            columns = {
                "key": part.column("key"),
                "n_a": pa.array(found.n_a, pa.int64()),
                "n_b": pa.array(found.n_b, pa.int64()),
                "n_groups": pa.array(found.n_groups, pa.int64()),
                "groups": pa.array(found.groups, pa.string()),
                "block": pa.array([block] * part.num_rows, pa.int64()),
                "links": pa.ListArray.from_arrays(ends, pa.array(found.links)),
                "times": pa.ListArray.from_arrays(ends, pa.array(found.times)),
            }
            yield pa.RecordBatch.from_pydict(columns)
            held += len(found.links)
            if held > BLOCK_LINKS:
                block, held = block + 1, 0

    kind = docs.schema[key].dataType.simpleString()
    schema = (
        f"key {kind}, n_a long, n_b long, n_groups long, groups string, block long, links array<long>, times array<long>"
    )
    return source.mapInArrow(align, schema).withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(part, link, n, best) for each link of each block: how many links between
    the same two ids the corpus has, and whether no a token has more with that
    b token."""
    each = aligned.select("block", F.inline(F.arrays_zip("links", "times")))
    in_block = each.groupBy("block", F.col("links").alias("link")).agg(F.sum("times").alias("n"))
    totals = in_block.groupBy("link").agg(F.sum("n").alias("n"))
    b = (F.col("link") % _IDS).alias("b")
    most = totals.groupBy(b).agg(F.max("n").alias("most"))
    ranked = totals.withColumn("b", b).join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))
    return in_block.select(F.col("block").alias("part"), "link").join(ranked, "link").select("part", "link", "n", "best")


def score_links(aligned: DataFrame) -> DataFrame:
    """`aligned` with n_links, n_best and count_sum in place of its links.

    n_links is the number of a text's links, n_best how many of them are their b
    token's most common link in the corpus, ties included, and count_sum the sum
    of how common each one is. `aligned` is what `align_tokens` returns, written
    down, with any column but block, links and times changed or left out. Texts
    are scored a block at a time, each with the counts of its own links only.
    """
    kept = [name for name in aligned.columns if name not in ("block", "links", "times")]

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        link, n, best = (counts.column(name).to_numpy() for name in ("link", "n", "best"))
        order = np.argsort(link)
        links = texts.column("links").combine_chunks()
        place = order[np.searchsorted(link, links.flatten().to_numpy(), sorter=order)]
        times = texts.column("times").combine_chunks().flatten().to_numpy()
        ends = np.cumsum(links.value_lengths().to_numpy())

        def sums(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[ends], prepend=0), pa.int64())

        scores = texts.select(kept)
        for name, values in (("n_links", times), ("n_best", times * best[place]), ("count_sum", times * n[place])):
            scores = scores.append_column(name, sums(values))
        return scores

    fields = [f"`{name}` {aligned.schema[name].dataType.simpleString()}" for name in kept]
    schema = ", ".join([*fields, "n_links long", "n_best long", "count_sum long"])
    return aligned.groupBy("block").cogroup(link_counts(aligned).groupBy("part")).applyInArrow(score, schema)
