"""Toxicity scores for texts that may hide their words.

Writers disguise words: `l0ser`, `l o s e r`, `looooser`. Each suspicious
stretch is taken as a noisy copy of plain letters. A channel model says how
likely it is that a letter was replaced by a sign, drawn out, or followed by a
stray sign; a character language model of the whole corpus says how likely the
letters are. The Viterbi algorithm finds the plain spelling that is likeliest
under both, and the restored text is scored by the words it contains.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.batches import portions
from tradelens.llm.storage import stored

# The labelled documents that a model is fitted on, at most. Which ones follows
# from a hash of their keys.
TRAINING_DOCUMENTS = 20_000
# Words that mark toxic texts: in how many of the training texts they must occur,
# and how many standard deviations above chance.
MIN_TEXTS = 8
MIN_DEVIATIONS = 6.0

# Letters that a sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
# The channel model: log probabilities of what happens to a letter, or to a run of
# one, in a disguised word.
REPLACED = math.log(0.2)
DRAWN_OUT = math.log(0.05)
STRAY_SIGN = math.log(0.0005)

_SIGN = r"0-9@$!|+*"
# Signs that may be punctuation after a word.
_PUNCTUATION = "!|+*"
_SUSPICIOUS = re.compile(
    # single letters and signs with separators between them
    rf"(?<![^\W_])(?:[a-z{_SIGN}][ ._\-]){{3,}}[a-z{_SIGN}](?![^\W_])"
    # signs before, between or after letters, or a letter three times in a row
    rf"|(?<![a-z{_SIGN}])(?=[{_SIGN}]+[a-z]|[a-z]+[{_SIGN}]|[a-z]*([a-z])\1\1)[a-z{_SIGN}]+"
)
_WORD = re.compile(r"[^\W\d_]+")

# The language model knows a-z as 1 to 26 and anything else as 0.
_SYMBOLS = 27
_ORDER = 4
_TO_SYMBOL = bytes(b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 0 for b in range(256))


def character_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each sequence of four symbols occurs in all texts.

    Tasks count their own texts and Spark adds the counts up. The table is
    bounded by the alphabet, whatever the corpus.
    """
    size = _SYMBOLS**_ORDER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for content in batch.column("text").cast(pa.binary()):
                symbols = np.frombuffer(b"\0\0\0" + (content.as_py() or b"").translate(_TO_SYMBOL) + b"\0", np.uint8)
                places = symbols[:-3].astype(np.int32)
                for later in (symbols[1:-2], symbols[2:-1], symbols[3:]):
                    places = places * _SYMBOLS + later
                total += np.bincount(places, minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["sequence", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "sequence long, n long")
    counts = np.zeros(size, np.float64)
    for row in counted.groupBy("sequence").agg(F.sum("n").alias("n")).collect():
        counts[row.sequence] = row.n
    return counts.reshape((_SYMBOLS,) * _ORDER)


def language_model(counts: np.ndarray, weight: float = 5.0) -> np.ndarray:
    """log P(symbol | three before it), each order smoothed by the one below."""
    probability = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _ORDER + 1):
        seen = counts.sum(axis=tuple(range(_ORDER - order)))
        probability = (seen + weight * probability) / (seen.sum(axis=-1, keepdims=True) + weight)
    return np.log(probability).astype(np.float32)


def lattice(noisy: str) -> list[list[tuple[str, float]]]:
    """What each run of equal letters or signs in a disguised word can stand for,
    with the log probability that it was written so.

    Signs before the last letter can be stray. Signs such as ! at the end may also
    be punctuation, and then stay.
    """
    runs, at = [], 0
    to_last_letter = len(noisy.rstrip("".join(LOOKALIKES)))
    to_punctuation = len(noisy.rstrip(_PUNCTUATION))
    for sign, run in groupby(noisy):
        times = len(list(run))
        letters = LOOKALIKES.get(sign, sign)
        replaced = REPLACED - math.log(len(letters)) if sign in LOOKALIKES else 0.0
        # Double letters are common, so only longer runs count as drawn out.
        lengths = [(times, 0.0)] if times <= 2 else [(1, DRAWN_OUT), (2, DRAWN_OUT)]
        choices = [(letter * n, drawn + replaced) for letter in letters for n, drawn in lengths]
        if at >= to_punctuation:
            choices.append((sign * times, 0.0))
        elif sign in LOOKALIKES and at < to_last_letter:
            choices.append(("", STRAY_SIGN))
        runs.append(choices)
        at += times
    return runs


def _symbols(plain: str) -> list[int]:
    """A run as the language model sees it: letters, or one mark for all signs."""
    return [ord(letter) - 96 for letter in plain] if plain[:1] not in LOOKALIKES else [0]


def restore_word(noisy: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised word."""
    paths = {(0, 0, 0): (0.0, "")}
    for choices in lattice("".join(sign for sign in noisy if sign not in " ._-")):
        longer: dict[tuple[int, int, int], tuple[float, str]] = {}
        for spelling, written in choices:
            symbols = _symbols(spelling)
            for state, (score, plain) in paths.items():
                score += written
                for symbol in symbols:
                    score += float(model[(*state, symbol)])
                    state = (*state[1:], symbol)
                if state not in longer or longer[state][0] < score:
                    longer[state] = (score, plain + spelling)
        paths = longer
    return max((score + float(model[(*state, 0)]), plain) for state, (score, plain) in paths.items())[1]


def _readings(text: str, model: np.ndarray, known: dict[str, tuple[str, str]]) -> tuple[str, str]:
    """`text` in lower case with its disguised words in plain letters: as is
    likeliest, and with all signs after a word's last letter left as they are."""
    text = text.lower()
    likely, careful, end = [], [], 0
    for found in _SUSPICIOUS.finditer(text):
        noisy = found[0]
        if noisy not in known:
            if len(known) > 100_000:
                known.clear()
            word = noisy.rstrip("0123456789@$!|+* ._-")
            plain = restore_word(noisy, model)
            known[noisy] = plain, restore_word(word, model) + noisy[len(word) :] if word != noisy else plain
        between = text[end : found.start()]
        likely += between, known[noisy][0]
        careful += between, known[noisy][1]
        end = found.end()
    return "".join(likely) + text[end:], "".join(careful) + text[end:]


def restore(text: str, model: np.ndarray) -> str:
    """`text` in lower case with its disguised words in plain letters."""
    return _readings(text, model, {})[0]


def restored_words(text: str, model: np.ndarray, known: dict[str, tuple[str, str]] | None = None) -> set[str]:
    """The distinct words of `text`, disguised ones in plain letters.

    Signs after a word can belong to it, as in `idio7`, or not, as in `idiot7`.
    Letters alone don't tell, so the words of both readings count. `known`
    keeps what was restored for later texts.
    """
    readings = set(_readings(text, model, {} if known is None else known))
    return {word for reading in readings for word in _WORD.findall(reading)}


@dataclass
class ToxicityModel:
    """`weights`: what a word adds to the log odds. `base`: the log odds of a
    text without any of them."""

    letters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    base: float = 0.0

    def score(self, text: str, known: dict[str, tuple[str, str]] | None = None) -> float:
        words = self.weights.keys() & restored_words(text, self.letters, known)
        odds = self.base + sum(sorted(self.weights[word] for word in words))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _with_words(docs: DataFrame, letters: np.ndarray) -> DataFrame:
    """(label, words): the distinct words of each restored text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, str]] = {}
        for batch in portions(batches):
            words = [sorted(restored_words(t, letters, known)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(words, pa.list_(pa.string()))], ["label", "words"]
            )

    return docs.select("label", "text").mapInArrow(split, "label int, words array<string>")


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """A model of what marks toxic texts, from labels of 0 and 1.

    The language model covers every text in `docs`. The words are learnt from
    at most TRAINING_DOCUMENTS labelled documents; of equal texts one counts,
    so that copies don't pass for evidence. Rows without a key or a label are
    left out. Without any labels each text gets the same score.
    """
    letters = language_model(character_counts(docs, text))
    chosen = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .filter("key is not null and label in (0, 1)")
        .orderBy(F.xxhash64("key"), "key")
        .limit(TRAINING_DOCUMENTS)
    )
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = source.join(F.broadcast(chosen), "key").dropDuplicates(["text"])
    training = stored(_with_words(sample, letters), "toxicity-training")

    texts, toxic = training.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = toxic / texts if texts else 0.0
    counted = training.select("label", F.explode("words").alias("word")).groupBy("word")
    deviation = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share) or 1.0))
    marks = (
        counted.agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
        .filter((F.col("n") >= MIN_TEXTS) & (deviation >= MIN_DEVIATIONS))
        .collect()
    )
    weights = {
        row.word: math.log((row.toxic + 0.5) / (toxic + 1)) - math.log((row.n - row.toxic + 0.5) / (texts - toxic + 1))
        for row in marks
    }
    unmarked = training.filter(~F.arrays_overlap("words", F.array(*map(F.lit, weights)))) if weights else training
    plain, plain_toxic = unmarked.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    return ToxicityModel(letters, weights, math.log((plain_toxic + 0.5) / (plain - plain_toxic + 0.5)))


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for each row of `docs`, from 0 to 1 for surely toxic.

    A null text counts as empty. Repeated rows are scored one by one, and other
    columns are left out.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, str]] = {}
        for batch in portions(batches):
            scores = [model.score(content, known) for content in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(scores, pa.float64())], ["key", "score"])

    schema = T.StructType([source.schema["key"], T.StructField("score", T.DoubleType())])
    return source.mapInArrow(rate, schema).withColumnRenamed("key", key)
